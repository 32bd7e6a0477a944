"""Test winnowing-based line deduplication against a brute-force comparison of all line runs."""

import random

import pytest

import corpus_pipeline
from shelfcast.llm.jobs import documents_without_repeated_lines
from shelfcast.llm.line_dedup import RunLength, remove_repeated_runs
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    random_text,
    table,
    make_documents_with_ids,
)


def reference_dedup(texts: list, min_run: RunLength) -> list:
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.encode().strip())
            for line_no, line in enumerate(lines)
            if line.encode().strip()
        ]
        removed = set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen and (
                    len(run) >= min_run.lines
                    or len(b" ".join(run).split()) >= min_run.words
                ):
                    removed.update(range(non_blank[first][0], non_blank[last][0] + 1))
                seen.add(run)
        results.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


@pytest.mark.parametrize(
    "least",
    [RunLength(), RunLength(lines=5, words=70), RunLength(lines=2, words=1000)],
    ids=str,
)
def test_removes_only_later_occurrences_of_runs_meeting_min_length(spark, least):
    rng = random.Random(least.lines)
    line_pool = [
        random_text(rng, length) for length in (1, 2, 3, 20, 29, 30, 49, 50, 80)
    ]
    line_pool += ["", " \r", f"  {line_pool[0]}\r"]
    texts = [*EDGE_CASE_TEXTS, "same\n" * 60]
    for _ in range(120):
        lines = [
            rng.choice(line_pool) if rng.random() < 0.85 else random_text(rng, 5)
            for _ in range(rng.randrange(14))
        ]
        texts.append("\n".join(lines))
    texts += rng.choices(texts, k=20)
    assert column(
        remove_repeated_runs(make_documents(spark, texts), least), "text"
    ) == reference_dedup(texts, least)


def test_keeps_repeated_short_line_and_removes_repeated_long_passage(spark):
    passage = random_text(random.Random(0), 51)
    deduped_df = remove_repeated_runs(
        make_documents(spark, [f"Menu\nown {i}\n{passage}\nend {i}" for i in range(3)])
    )
    assert column(deduped_df, "text")[1:] == [
        "Menu\nown 1\nend 1",
        "Menu\nown 2\nend 2",
    ]
    assert column(deduped_df, "removed_runs") == [[], *[[{"start": 2, "end": 3}]] * 2]


def test_job_and_pipeline_remove_short_lines_found_in_twenty_documents(spark, tmp_path):
    bodies = [f"own {i}\nin nineteen\nend {i}" if i else "own" for i in range(20)]
    texts = [f"Menu\n{body}\n Share this \nAll rights reserved" for body in bodies]
    # A duplicate row does not count towards document frequency, but a row with a null ID does.
    docs = make_documents_with_ids(
        spark, [*enumerate(texts[:19]), (18, texts[18]), (None, texts[19])]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [texts[0], *bodies[1:19], bodies[18], bodies[19]]
    assert (
        column(documents_without_repeated_lines(spark, str(tmp_path)), "text")
        == expected
    )
    assert (
        column(corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)), "text")
        == expected
    )


def test_removes_duplicate_of_very_long_text_as_single_run(spark):
    text = "\n".join(f"line {i}" for i in range(30_000))
    deduped_df = remove_repeated_runs(
        make_documents(spark, [text, f"before\n{text}\nafter"])
    )
    assert column(deduped_df, "text") == [text, "before\nafter"]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, "a\nb\nc\nd", "x", 9),
        (5, "a\nb\nc", "y", 9),
        (5, "a\nb\nc", "z", 9),
        (None, None, None, None),
    ]
    docs = table(
        spark, rows, "doc_id long, text string, finding string, n_removed_lines int"
    )
    assert to_sorted_tuples(remove_repeated_runs(docs), *docs.columns) == [
        (None, None, None, 0),
        (None, "d", "x", 3),
        (5, "a\nb\nc", "y", 0),
        (5, "a\nb\nc", "z", 0),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    deduped_df = remove_repeated_runs(make_documents_with_ids(spark, []))
    deduped_df.explain(extended=True)
    assert deduped_df.isEmpty() and "Python" not in capsys.readouterr().out
