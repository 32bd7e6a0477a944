"""Tests for deduplication by key, row replication, and ranking across partitions."""

from itertools import accumulate

from pyspark.sql.functions import col, desc, lit, spark_partition_id

from shelfcast.operators.keys import (
    get_max_row_per_key,
    repeat_rows,
    deduplicate_dropping_conflicts,
)
from shelfcast.operators.ranking import with_running_totals
from shelfcast.session import create_small_dataframe
from tests.comparing import to_sorted_tuples


def test_later_order_columns_break_ties(spark):
    rows = [("a", 1, 9), ("a", 2, 1), ("a", 2, 3), ("a", 2, 3), (None, 0, 0)]
    max_rows_df = get_max_row_per_key(
        create_small_dataframe(spark, rows, "k string, x int, y int"), ["k"], ["x", "y"]
    )
    assert to_sorted_tuples(max_rows_df) == [(None, 0, 0), ("a", 2, 3)]


def test_deduplication_uses_null_safe_equality(spark):
    rows = [
        ("copies", None, 1),
        ("copies", None, 1),
        ("differ", None, 1),
        ("differ", 1, 1),
        ("single", 2, 2),
    ]
    deduplicated_df = deduplicate_dropping_conflicts(
        create_small_dataframe(spark, rows, "k string, x int, y int"), ["k"]
    )
    assert to_sorted_tuples(deduplicated_df) == [("copies", None, 1), ("single", 2, 2)]


def test_repeat_rows_spreads_hot_key_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": 10, "hot": 1001}
    repeated_df = repeat_rows(
        create_small_dataframe(spark, list(counts.items()), "k string, n bigint"),
        "n",
        chunk=10,
    )
    assert to_sorted_tuples(repeated_df.groupBy("k").count()) == [
        ("chunk", 10),
        ("hot", 1001),
        ("one", 1),
    ]
    assert (
        max(
            count
            for _, count in to_sorted_tuples(
                repeated_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1001 / 3
    )


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).withColumn("amount", col("id") * 37 % 11)
    totals_df = with_running_totals(
        df, [desc("amount"), "id"], {"rank": lit(1), "total": col("amount")}
    )

    ids = sorted(range(500), key=lambda row_id: (-(row_id * 37 % 11), row_id))
    running_totals = list(accumulate(row_id * 37 % 11 for row_id in ids))
    expected = [
        (rank + 1, ids[rank], running_totals[rank], 500, running_totals[-1])
        for rank in range(500)
    ]
    assert (
        to_sorted_tuples(
            totals_df, "rank", "id", "total", "rank_overall", "total_overall"
        )
        == expected
    )
