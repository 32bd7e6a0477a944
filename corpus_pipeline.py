"""Corpus pipeline: toxicity filtering, line and document deduplication, decontamination, and tokenization.

Each stage takes the session, the previous stage's output, and the input directory, which contains ``documents``,
``labels`` and ``benchmark``. All stages except the last preserve the input columns. Null and empty texts pass through
every stage, and empty input produces empty output.

Usage: ``python corpus_pipeline.py --input FOLDER --output FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from shelfcast.llm import (
    decontamination,
    jaccard,
    jobs,
    line_dedup,
    tokenization,
    toxicity,
)
from shelfcast.llm.batches import releasing_shuffles
from shelfcast.session import create_session_builder
from shelfcast.sources.folders import Location, materialize, working_folder
from shelfcast.sources.tables import StoredTable


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the input labels and drop the rows it flags. Each row is scored on its text alone."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier line runs and boilerplate, drop rows left blank, and recompute ``n_chars``.

    Identical rows get the same result, and rows with a null ``doc_id`` are ordered last.
    """
    # Spark does not prune struct fields before a join, so leaving the text in the struct would shuffle it twice.
    row_without_text = struct("*").withField("text", lit(""))
    packed_df = docs.select("doc_id", "text", row_without_text.alias("row"))
    deduped_df = line_dedup.remove_repeated_runs(
        packed_df, boilerplate=line_dedup.BOILERPLATE_MIN_DOCS
    )
    is_modified = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.where(~is_modified | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate cluster. Rows with a null ID are always kept."""
    return jaccard.keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows in which benchmark passages make up at least 5% of the text."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag for each row."""
    encoded_df = tokenization.round_trip(
        docs.select("doc_id", "text"), jobs.load_tokenizer(spark)
    )
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result to shared storage for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with releasing_shuffles(spark), working_folder(spark) as work_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), work_dir)
        return materialize(last_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result in ``output_dir`` under the stage name.

    A restarted run resumes after the last fully written stage. Input changes are not detected, so use a new output
    directory for new input.
    """
    tables = [StoredTable(Location(spark, output_dir) / name) for name, _ in STAGES]
    num_completed = max(
        (
            stage_num
            for stage_num, table in enumerate(tables, start=1)
            if table.is_complete()
        ),
        default=0,
    )
    docs = (
        tables[num_completed - 1].read()
        if num_completed
        else jobs.read_table(spark, sf_dir, "documents")
    )
    with releasing_shuffles(spark):
        for (_, stage), table in zip(STAGES[num_completed:], tables[num_completed:]):
            docs = table.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder for the result of each stage",
    )
    args = parser.parse_args()
    run_resumable(
        create_session_builder("shelfcast corpus pipeline").getOrCreate(),
        args.input,
        args.output,
    )


if __name__ == "__main__":
    main()
