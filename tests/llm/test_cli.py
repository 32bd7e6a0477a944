"""End-to-end tests for the corpus CLI. All texts, insults, chat turns and credentials are synthetic."""

import json
import os
import random

import pandas as pd
import pytest

from shelfcast.llm.cli import main
from shelfcast.llm.jobs import TOKENIZER_FILE
from tests.llm.corpus import random_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a command with input and output paths under ``tmp_path`` and returns its exit code."""

    def run_command(command: str, source: str, target: str, **options) -> int:
        cli_args = {"input": tmp_path / source, "output": tmp_path / target, **options}
        return main(
            [command, *(f"--{name}={value}" for name, value in cli_args.items())]
        )

    return run_command


def write_texts(path, texts: list[str], key: str = "doc_id") -> None:
    pd.DataFrame({key: range(len(texts)), "text": texts}).to_parquet(path)


def read_column(path, name: str) -> list:
    pdf = pd.read_parquet(path)
    return pdf.sort_values(pdf.columns[0])[name].tolist()


def test_encode_decode_round_trip(run, tmp_path):
    texts = ["Hello, world", "naïve 😀", ""]
    model_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    write_texts(tmp_path / "docs", texts)
    assert (
        run("encode", "docs", "ids", model=model_path)
        == run("decode", "ids", "texts", model=model_path)
        == 0
    )
    assert read_column(tmp_path / "texts", "decoded") == texts


def test_trained_models_are_saved_and_loaded_for_scoring(run, tmp_path):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 9)} {'gribnak' * (n < 20)} {random_text(rng, 9)}"
        for n in range(200)
    ]
    write_texts(tmp_path / "docs", texts)
    write_texts(tmp_path / "new", ["you gribnak", "you stranger"])
    pd.DataFrame(
        {"doc_id": range(200), "toxic": [int(n < 20) for n in range(200)]}
    ).to_parquet(tmp_path / "labels")
    assert [
        run("train_toxicity", "docs", "abuse.json", labels=tmp_path / "labels")
        for _ in range(2)
    ] == [0, 1]
    assert run("score_toxicity", "new", "judged", model=tmp_path / "abuse.json") == 0
    assert [score >= 0.7 for score in read_column(tmp_path / "judged", "toxicity")] == [
        True,
        False,
    ]

    assert run("train_language_model", "docs", "trigrams") == 0
    assert run("score_language", "new", "scores", model=tmp_path / "trigrams") == 0
    assert read_column(tmp_path / "scores", "n_known") == [2, 1]


def test_passes_options_to_deduplication_operators(run, tmp_path):
    write_texts(tmp_path / "docs", ["a b\nc", "a b\nd"])
    pd.DataFrame(
        {"vec_id": [0, 1], "embedding": [[1.0, 0.0], [1.0, 0.001]]}
    ).to_parquet(tmp_path / "vectors")
    assert run("dedup_lines", "docs", "shorter", lines=1) == 0
    assert read_column(tmp_path / "shorter", "text") == ["a b\nc", "d"]
    assert run("dedup_documents", "docs", "fewer", words=1, percent=50) == 0
    assert read_column(tmp_path / "fewer", "doc_id") == [0]
    assert run("dedup_embeddings", "vectors", "groups", cosine=1.0) == 0
    assert read_column(tmp_path / "groups", "kept") == [True, True]


def test_scans_can_be_chained(run, tmp_path):
    write_texts(
        tmp_path / "docs", ["password = not-a-real-one", "what is two plus two"]
    )
    write_texts(tmp_path / "items", ["Two plus two?"], "item_id")
    assert (
        run("scan_secrets", "docs", "once")
        == run("scan_licenses", "once", "twice")
        == 0
    )
    assert list(map(len, read_column(tmp_path / "twice", "secrets"))) == [1, 0]
    assert run("scan_benchmark", "twice", "leaks", benchmark=tmp_path / "items") == 0
    assert read_column(tmp_path / "leaks", "n_hit") == [0, 3]


def test_validates_chats_against_tool_schema_file(run, tmp_path):
    tool_call = '<tool_call>{"id": "a", "name": "search", "arguments": {}}</tool_call>'
    pd.DataFrame(
        {"conv_id": [1], "turn": [0], "role": ["assistant"], "text": [tool_call]}
    ).to_parquet(tmp_path / "turns")
    (tmp_path / "tools.json").write_text(
        json.dumps({"search": {"required": ["query"]}})
    )
    assert run("format_chats", "turns", "chats", tools=tmp_path / "tools.json") == 0
    assert list(read_column(tmp_path / "chats", "problems")[0]) == [
        "bad_argument $.query: required",
        "missing_result",
    ]


def test_rejects_missing_input_and_output_that_overwrites_input(run, tmp_path):
    write_texts(tmp_path / "docs", ["a"])
    assert run("scan_secrets", "docs", "scanned") == 0
    assert (
        run("scan_secrets", "absent", "result")
        == run("scan_licenses", "scanned", "scanned")
        == 1
    )
    assert list(pd.read_parquet(tmp_path / "scanned")) == ["doc_id", "text", "secrets"]
