"""Test winnowing-based decontamination against a brute-force search over all benchmark windows."""

import random
import re

import pyarrow as pa
import pytest

from shelfcast.llm import sql
from shelfcast.llm.decontamination import drop_contaminated, find_contamination, winnow
from shelfcast.llm.jobs import benchmark_contamination
from shelfcast.llm.words import SPLIT_ON_PUNCTUATION, Words
from tests.comparing import assert_same_rows, run_query, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    random_text,
    table,
    make_documents_with_ids,
    words,
)


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def reference_hits(
    text: str | None, items: list, window: int
) -> tuple[int, set[int], list[int]]:
    def tokenize(content):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (content or "").encode().lower())

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in enumerate(map(tokenize, items)):
        width = min(len(item_tokens), window)
        windows = {
            tuple(item_tokens[start : start + width])
            for start in range(len(item_tokens) - width + 1)
            if item_tokens
        }
        for start in (
            start
            for start in range(len(doc_tokens))
            if tuple(doc_tokens[start : start + width]) in windows
        ):
            hit_positions.update(range(start, start + width))
            matched_item_ids.add(item_id)
    return len(doc_tokens), hit_positions, sorted(matched_item_ids)


@pytest.mark.parametrize("vocabulary, window", [(2, 13), (500, 13), (4, 6)])
def test_find_contamination_matches_brute_force_search(spark, vocabulary, window):
    rng = random.Random(vocabulary)
    lengths = [*range(1 if vocabulary > 100 else window - 3, 16), 30, 40, 60]
    items = [
        *(random_text(rng, length, vocabulary) for length in lengths),
        "same " * 20,
        *EDGE_CASE_TEXTS,
    ]
    texts = [*EDGE_CASE_TEXTS, "SAME, " * 5000]
    for _ in range(150):
        item_tokens = rng.choice(items[: len(lengths)]).split()
        passage = item_tokens[rng.choice([0, 0, 1, 9]) :][
            : rng.choice([window - 1, window, window + 1, 99])
        ]
        padding = [words(rng, rng.choice([0, 1, 25]), vocabulary) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n", "_"])
            .join(padding[0] + passage + padding[1])
            .upper()
        )

    result_rows = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items)), window
    ).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        n_words, hit_positions, item_ids = reference_hits(
            texts[row.doc_id], items, window
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hit_positions
        )


def test_winnowing_selects_about_one_third_of_ngrams():
    text = random_text(random.Random(0), 20_000)
    positions, _ = winnow(Words.split(pa.array([text]), SPLIT_ON_PUNCTUATION), 13)
    assert len(positions) / 20_000 == pytest.approx(2 / 6, abs=0.02)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = random_text(random.Random(0), 13)
    texts = [f"{item} {'pad ' * padding}" for padding in (247, 248)]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [(1, item)])
    )
    assert column(result_df, "contaminated") == [True, False]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "leaked item", "a"),
        (1, "leaked item", "a"),
        (1, "clean", "b"),
        (None, "leaked item", "c"),
    ]
    docs_df = table(
        spark,
        [*rows, (None, None, "d"), (2, "no id", "e")],
        "doc_id long, text string, contaminated string",
    )
    benchmark_df = make_benchmark(
        spark, [(7, "leaked item"), (7, "leaked item"), (None, "no id")]
    )
    assert to_sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == [
        (None, None, "d"),
        (1, "clean", "b"),
    ]
    assert to_sorted_tuples(
        find_contamination(docs_df, benchmark_df).where("contaminated"),
        "doc_id",
        "n_hit",
        "item_ids",
    ) == [
        (None, 2, [7]),
        *[(1, 2, [7])] * 2,
        (2, 2, []),
    ]


def test_handles_empty_tables(spark):
    assert find_contamination(
        make_documents_with_ids(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert column(
        find_contamination(make_documents(spark, ["a"]), make_benchmark(spark, [])),
        "n_hit",
    ) == [0]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_query(sample_dir, sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
