"""Test the corpus pipeline on a synthetic corpus with a test case injected for each stage."""

import random

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from shelfcast.sources.folders import materialize
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long, row string, toxicity string, n_removed_lines string, ids string"
CLEAN, TOXIC = range(100), range(100, 120)
(
    UNLABELLED_TOXIC,
    EXACT_COPY,
    WITH_REPEATED_PASSAGE,
    NEAR_COPY,
    LEAK,
    NULL_TEXT,
    EMPTY_TEXT,
) = range(120, 127)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    texts_by_id = {doc_id: random_text(rng, 80) for doc_id in CLEAN}
    texts_by_id |= {
        doc_id: f"{random_text(rng, 30)} gribnak {random_text(rng, 30)} gribnak"
        for doc_id in [*TOXIC, UNLABELLED_TOXIC]
    }
    return texts_by_id | {
        EXACT_COPY: texts_by_id[0],
        WITH_REPEATED_PASSAGE: f"Its own line\n{texts_by_id[1]}",
        NEAR_COPY: f"{texts_by_id[2]} and more",
        LEAK: random_text(rng, 40),
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        None: "A text without an id",
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None if text is None else len(text), *"abcd")
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": table(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA),
        "labels": table(
            spark,
            [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]],
            "doc_id long, toxic int",
        ),
        "benchmark": table(spark, [(1, texts[LEAK])], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_only_its_target_cases(spark, folder, texts):
    docs = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = set(texts)
    dropped_ids_by_stage = [
        {*TOXIC, UNLABELLED_TOXIC},
        {EXACT_COPY},
        {NEAR_COPY},
        {LEAK},
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == original_df.dtypes
        assert {
            doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")
        } == remaining_ids
    assert to_sorted_tuples(docs.exceptAll(original_df)) == [
        (WITH_REPEATED_PASSAGE, "Its own line", 12, *"abcd")
    ]


def test_full_run_encodes_each_retained_document_once(spark, folder):
    retained_ids = [None, *CLEAN, WITH_REPEATED_PASSAGE, NULL_TEXT, EMPTY_TEXT]
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, folder), "doc_id", "lossless"
    ) == [(doc_id, True) for doc_id in retained_ids]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int, fail_condition: str = "false"):
        def stage(_spark, docs, _folder):
            started_stages.append(doc_id)
            return docs.where(
                f"doc_id <> {doc_id} AND assert_true(NOT {fail_condition}) IS NULL"
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_drop_stage(0),
            make_drop_stage(1, fail_condition="doc_id = 50"),
            make_drop_stage(2),
        ],
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_drop_stage(1)
    for _ in range(2):
        assert to_sorted_tuples(
            corpus_pipeline.run_resumable(spark, folder, str(tmp_path)), "doc_id"
        )[0] == (3,)
        assert started_stages == [0, 1, 1, 2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).isEmpty()
