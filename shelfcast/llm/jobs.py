"""Jobs that run the corpus operators with production settings on the Parquet tables in an input directory.

Large outputs such as token ids and item lists are reported as SHA-256 digests so that runs can be compared.
"""

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shelfcast.errors import ConfigurationError
from shelfcast.llm import language_model, tokenization, toxicity
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from shelfcast.llm.jaccard import find_similar_groups
from shelfcast.llm.licenses import find_licenses
from shelfcast.llm.line_dedup import BOILERPLATE_MIN_DOCS, remove_repeated_runs
from shelfcast.llm.secret_scan import SECRET_PATTERNS, find_secrets
from shelfcast.sources.folders import Location

TOKENIZER_FILE = "piece_bpe_32k.model"
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 3


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, input_dir) / f"{name}.parquet").path)


def held_out(n_folds: int) -> Column:
    """Flag the documents in the one fold out of ``n_folds`` that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return tokenization.load_model(spark, f"{model_dir}/{TOKENIZER_FILE}")


def train_toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, input_dir, "labels").where(~held_out(TOXICITY_FOLDS))
    return toxicity.train(read_table(spark, input_dir, "documents"), labels)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained without the held-out fold."""
    docs = read_table(spark, input_dir, "documents")
    model = language_model.train(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.value.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark passages, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256_digest(array_sort(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with their spans and the best license text coverage."""

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["license"], finding["start"], finding["end"])

    return find_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        _count("licenses").alias("n_licenses"),
        "license_category",
        array_max("licenses.coverage").alias("best_coverage"),
        array_join(transform("licenses", format_span), ",").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    tokenized = tokenization.round_trip(
        read_table(spark, input_dir, "documents"), load_tokenizer(spark, tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        _sha256_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove runs of lines and boilerplate that already appeared earlier in the corpus from each document."""
    cleaned = remove_repeated_runs(
        read_table(spark, input_dir, "documents"), boilerplate=BOILERPLATE_MIN_DOCS
    )
    return cleaned.select(
        "doc_id",
        "text",
        _count("removed_runs").alias("n_removed_runs"),
        "n_removed_lines",
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return find_similar_groups(read_table(spark, input_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicate_vectors(read_table(spark, input_dir, "embeddings"))


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the spans of all secrets in each document, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in known_kinds),
        _sha256_digest(format_spans(filter_by_kind(*known_kinds))).alias("base_sha256"),
        array_join(format_spans("secrets"), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's toxicity probability and flag those at or above the rejection threshold."""
    scored = toxicity.score(
        read_table(spark, input_dir, "documents"),
        train_toxicity_model(spark, input_dir),
    )
    return scored.select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _sha256_digest(texts: Column) -> Column:
    return sha2(array_join(texts, ","), 256)
