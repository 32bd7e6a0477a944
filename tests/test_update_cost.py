"""Tests for the shuffle cost of small updates to a large table when they exceed the broadcast threshold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfcast.operators import keys
from shelfcast.sources.folders import Location
from shelfcast.sources.tables import StoredTable
from tests.comparing import assert_same_rows
from tests.shuffling import measure_shuffle


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_is_exact_despite_false_positives(spark, monkeypatch, how):
    monkeypatch.setattr(keys, "FILTER_WORDS", 1)
    large_df = spark.range(500).selectExpr("nullif(id % 300, 7) AS k", "id")
    small_df = spark.range(40).selectExpr("nullif(id % 20, 3) AS k", "id AS v")
    assert_same_rows(
        keys.bloom_filter_join(large_df, small_df, ["k"], how),
        large_df.join(small_df, ["k"], how),
    )


def test_read_after_upsert_shuffles_only_changed_keys(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = StoredTable(Location(spark, str(tmp_path / "table")), ["id"])
    table.replace(spark.range(10_000).withColumn("v", lit(0)))
    table.upsert(spark.range(10).withColumn("v", lit(1)))
    assert measure_shuffle(spark, table.read().collect)[0] < 100
    assert (
        measure_shuffle(spark, table.read(matching=spark.range(5, 15)).collect)[0] < 100
    )
    assert tuple(table.read().agg(count("*"), F.sum("v")).first()) == (10_000, 10)
