"""Skew-tolerant deduplication and join helpers.

A single hot key may account for much of a table. These helpers reduce each key's rows within every
input partition before the shuffle, so a task receives only a few rows per key from each partition.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

COPIES_PER_CHUNK = 100_000
MAX_PARTITIONS = 2**24
# Maximum Bloom filter size in 64-bit words. With ten million keys, it still rejects 90% of non-matching rows.
FILTER_WORDS = 2**20
# Broadcast lookup tables up to this size, which is far cheaper than shuffling the sales table.
MAX_BROADCAST_BYTES = 96 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Make an aggregate eligible for skew join optimization when it is joined to a table with hot keys.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. The ``coalesce``
    merges no partitions; it only makes Spark discard the aggregate's known output partitioning.
    """
    return aggregated_df.coalesce(MAX_PARTITIONS)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a lookup table is small enough to broadcast. Always false if the session disables broadcasts.

    The size is measured from the rows, because Spark only learns it after shuffling the other side of the join.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    [size_bytes] = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def bloom_filter_join(
    rows: DataFrame, build_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which only a small fraction of ``rows`` has a match in ``build_df``.

    A small fraction of a large table can still be too big to broadcast, so a bounded-size Bloom filter is broadcast
    instead and only rows that pass it are shuffled for the exact join. Join key types must match on both sides.
    """
    candidate_df, unmatched_df = split_by_bloom_filter(rows, build_df, key)
    joined_df = candidate_df.join(build_df, list(key), how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``build_df`` and definite non-matches."""
    word_index, mask = _get_bloom_word_and_mask(key)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(might_match).drop(*bloom_filter.columns), probed_df.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def _get_bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (32, 38, 44)
    )
    return expr(f"pmod({hash_sql}, {FILTER_WORDS})"), expr(mask_sql)


def get_max_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top row for each key, sorted by the ``order`` columns descending.

    Spark plans the rank filter as a window group limit on both sides of the shuffle. Partitioning by the
    key's hash first lets both sorts compare one number instead of several strings.
    """
    window = Window.partitionBy(xxhash64(*key), *key).orderBy(
        *(desc(name) for name in order)
    )
    return (
        rows.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def deduplicate_dropping_conflicts(
    rows: DataFrame, key: Sequence[str], ignoring: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, dropping keys whose rows differ outside the trailing ``ignoring`` columns."""
    values = struct(*(name for name in rows.columns if name not in key))
    min_max_df = rows.groupBy(*key).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    min_row, max_row = (
        col(name).dropFields(*ignoring) if ignoring else col(name)
        for name in ("least", "greatest")
    )
    return prepare_for_skew_join(
        min_max_df.where(min_row == max_row).select(*key, "greatest.*")
    )


def repeat_rows(
    rows: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by its ``count_col`` value. Large counts are split into chunks and distributed across tasks."""
    chunks = rows.where(col(count_col) > 0).withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk)))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies_in_chunk = least(col(count_col) - col("_done"), lit(chunk)).cast("int")
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), copies_in_chunk)))
        .drop(count_col, "_done", "_copy")
    )
