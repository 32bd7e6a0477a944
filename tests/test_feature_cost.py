"""Tests for the shuffle cost of building the feature table and the source of its name columns."""

import pyarrow.parquet as pq

from shelfcast.plans.features.table import feature_table
from shelfcast.plans.preparation.dataset import retail_dataset
from shelfcast.settings import Settings
from tests.shuffling import write_long_history, measure_shuffle


def test_features_from_new_dataset_do_not_shuffle_name_columns(spark, tmp_path):
    input_dir, sales_count = write_long_history(tmp_path, name_bytes=2000)
    assert (
        measure_shuffle(spark, lambda: feature_table(spark, input_dir))[1]
        < 150 * sales_count
    )


def test_features_from_stored_dataset_use_stored_names(spark, tmp_path_factory):
    old_input_dir, new_input_dir, output_dir = (
        tmp_path_factory.mktemp(name) for name in ("then", "now", "output")
    )
    stored_row = (
        retail_dataset(
            spark, write_long_history(old_input_dir, name_bytes=4)[0], str(output_dir)
        )
        .select("store_name")
        .first()
    )
    features_df = feature_table(
        spark, write_long_history(new_input_dir, name_bytes=5)[0], str(output_dir)
    )
    assert features_df.select("store_name").distinct().collect() == [stored_row]


def test_features_with_extra_columns_do_not_shuffle_name_columns(spark, tmp_path):
    input_dir, sales_count = write_long_history(tmp_path, name_bytes=2000)
    sales_table = pq.read_table(tmp_path / "sales_transaction.parquet")
    pq.write_table(
        sales_table.append_column("booked", sales_table["qty"]),
        tmp_path / "sales_transaction.parquet",
    )
    settings = Settings(keep_extra_columns=True)
    assert (
        measure_shuffle(
            spark, lambda: feature_table(spark, input_dir, settings=settings)
        )[1]
        < 150 * sales_count
    )
