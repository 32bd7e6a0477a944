"""Tests for the shuffle volume and task sizing of the dataset build."""

from pyspark.sql.functions import trunc

from shelfcast.operators import cleaning
from shelfcast.plans.preparation.dataset import retail_dataset
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SALES
from shelfcast.session import get_shuffle_partitions, configure_task_size
from shelfcast.sources.folders import materialize
from tests.comparing import assert_same_rows
from tests.shuffling import write_long_history, measure_shuffle, get_shuffle_file_sizes


def test_build_shuffles_each_sales_row_once(spark, tmp_path):
    input_dir, sales_count = write_long_history(tmp_path)
    assert (
        sales_count
        <= measure_shuffle(spark, lambda: retail_dataset(spark, input_dir))[0]
        < 1.2 * sales_count
    )


def test_skew_handling_does_not_change_deduplication_result(
    spark, chain_dir, monkeypatch
):
    monkeypatch.setattr(cleaning, "CROWDED_MONTH_ROWS", 30)
    workspace = Workspace(spark, chain_dir)
    valid_df = materialize(
        cleaning.get_valid_sales(workspace.read(SALES), workspace.masters)
    )
    skewed_months_df = cleaning.find_skewed_months(valid_df)
    assert (
        0
        < skewed_months_df.count()
        < valid_df.select(trunc("date", "month"), "store_id", "product_id")
        .distinct()
        .count()
    )
    assert_same_rows(
        cleaning.deduplicate_by_month(valid_df, skewed_months_df).drop("_month"),
        cleaning.deduplicate_with_counts(valid_df),
    )


def test_shuffle_partitions_grow_with_input_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    for input_bytes, expected_partitions in [
        (0, 8),
        (1 << 30, 256),
        (6 << 30, 1536),
        (1 << 30, 1536),
    ]:
        configure_task_size(session, input_bytes)
        assert get_shuffle_partitions(session) == expected_partitions
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"


def test_build_cleans_up_sales_shuffle_files(spark, tmp_path):
    input_dir, _ = write_long_history(tmp_path)
    existing_files = get_shuffle_file_sizes(spark)
    _, bytes_written = measure_shuffle(spark, lambda: retail_dataset(spark, input_dir))
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )
        < bytes_written / 2
    )
