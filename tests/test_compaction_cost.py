"""Tests for the shuffle cost of compacting a small upsert into a large table."""

from shelfcast.sources.folders import Location
from shelfcast.sources.tables import StoredTable
from tests.comparing import assert_same_rows
from tests.shuffling import measure_shuffle


def test_compaction_avoids_shuffling_unchanged_rows_and_preserves_ledger(
    spark, tmp_path
):
    table = StoredTable(
        Location(spark, str(tmp_path / "table")),
        key=["id"],
        order=["id div 10000", "id"],
    )
    base_df = spark.range(20_000).selectExpr("id", "1 AS qty", "1 AS version")
    updates_df = spark.range(19_990, 20_010).selectExpr(
        "id", "2 AS qty", "2 AS version"
    )
    table.replace(base_df.drop("version"), attach=table.attach_ledger(base_df))
    table.upsert(updates_df)

    assert measure_shuffle(spark, table.compact)[0] < 1000
    expected_df = base_df.where("id < 19990").union(updates_df)
    assert table.pending_upserts() == 0
    assert_same_rows(spark.read.parquet(table.folder.path), expected_df.drop("version"))
    assert_same_rows(table.read_ledger(), expected_df)
