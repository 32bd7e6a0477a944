"""Column helpers for transforming corpus rows while preserving their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

ROW_KEY = ["doc_id", "text_hash"]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and sanitized ``text``. The key distinguishes rows even if ``doc_id`` is null or duplicated."""
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), sanitized_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column, computing the struct once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the columns returned by ``build_columns(finding)``.

    Expects at most one finding per ``ROW_KEY``; ``finding`` is null for unmatched rows. The findings are the build
    side of a shuffle hash join, so the texts are never sorted.
    """
    temp_col = unique_column_name(docs, "finding")
    finding = col(temp_col)
    join_condition = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        xxhash64("text") == finding["text_hash"]
    )
    finding_structs = findings.select(F.struct("*").alias(temp_col)).hint(
        "shuffle_hash"
    )
    return (
        docs.join(finding_structs, join_condition, "left")
        .withColumns(build_columns(finding))
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def group_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Assign the same ``stretch`` group id to overlapping or adjacent ``[start, end)`` ranges of each ``ROW_KEY``."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn(
        "stretch", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    return flagged.withColumn("stretch", F.sum("stretch").over(window))
