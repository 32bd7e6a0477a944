"""Tests for the dataset job's output, failure conditions and reporting."""

import csv
import logging
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.errors import DataQualityError, MissingInputError
from shelfcast.operators import cleaning
from shelfcast.operators.table_checks import run_dataset_checks, run_feature_checks
from shelfcast.plans.preparation.dataset import DATASET_STAGE, retail_dataset
from shelfcast.plans.quality.reports import validation_gate
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import RAW_TABLES, SALES, SERIES_ORDER
from shelfcast.settings import Settings
from tests import made_up
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql_definition
from tests.made_up import make_sale

DAY = date(2026, 5, 5)
STRICT_SETTINGS = Settings(strict=True)


def test_output_is_sorted_by_month_store_product_and_date(chain_output):
    files = sorted(Path(chain_output, "retail_dataset").glob("part-*"))
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=SERIES_ORDER).to_pylist()
    ]
    assert keys == sorted(keys, key=lambda key: (key[-1].replace(day=1), key))


def test_deduplication_keeps_latest_valid_row_and_breaks_ties_by_qty_revenue_and_promotion(
    chain_dataset,
):
    deduplicated_df = chain_dataset.where(
        (col("date") == DAY) & (col("store_id") == "S1")
    )
    assert to_sorted_tuples(
        deduplicated_df, "product_id", "promotion_id", "qty", "revenue_diff"
    ) == [
        ("P1", "PROMO00", 5, 0.0),
        ("P2", "PROMO00", 7, 0.01),
        ("P3", "PROMO04", 0, 0.0),
        ("P4", "PROMO01", 140, 0.0),
    ]


def test_rejected_master_rows_are_quarantined_with_their_values(
    spark, chain_dir, chain_output
):
    quarantine_df = spark.read.parquet(f"{chain_output}/master_quarantine")
    expected = run_sql_definition(
        chain_dir, "master_row_status", "SELECT * FROM result WHERE status <> 'usable'"
    )
    assert_same_rows(quarantine_df.drop("record"), expected)
    assert "Broken twin" in quarantine_df.where("master_id = 'P1'").first().record


def test_output_is_unaffected_by_input_order_and_duplicates(
    spark, tmp_path, chain_dataset
):
    duplicated_tables = {
        table: random.Random(1).sample(rows * 2, len(rows) * 2)
        for table, rows in made_up.make_dirty_tables().items()
    }
    assert_same_rows(
        retail_dataset(spark, made_up.write_tables(tmp_path, duplicated_tables)),
        chain_dataset.drop("received_at"),
    )


def test_rerun_overwrites_output_and_logs_summary(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "shelfcast")
    for run_index, sales in enumerate(
        [[make_sale(DAY, qty=-1), make_sale(DAY, "S2")], [make_sale(DAY, qty=3)]]
    ):
        input_dir = made_up.write_tables(
            tmp_path / str(run_index), made_up.make_clean_tables(sales)
        )
        result_df = retail_dataset(spark, input_dir, tmp_path / "out")
    assert to_sorted_tuples(result_df, "store_id", "qty") == [("S1", 3)]
    assert spark.read.parquet(str(tmp_path / "out/sales_quarantine")).isEmpty()
    assert (
        "1 rows from 2026-05-05 to 2026-05-05, total qty 3, total revenue 30.0"
        in caplog.text
    )


def test_csv_inputs_pass_strict_build_and_match_parquet_inputs(spark, tmp_path):
    tables = made_up.make_clean_tables(
        [make_sale(DAY, "S2", product, "PROMO02") for product in made_up.PRICES]
    )
    for table in RAW_TABLES:
        with open(
            tmp_path / f"{table.file_name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            column_count = len(table.required)
            csv.writer(file).writerows(
                row[:column_count][::-1]
                for row in [tuple(table.required), *tables[table]]
            )
    expected = run_sql_definition(
        made_up.write_tables(tmp_path / "parquet", tables), "retail_dataset"
    )
    assert_same_rows(
        retail_dataset(spark, tmp_path, settings=STRICT_SETTINGS), expected
    )


def test_strict_build_raises_on_first_failed_check_and_writes_nothing(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path / "in",
        made_up.make_clean_tables(
            [make_sale(DAY)] * 3 + [make_sale(DAY, "S404", qty=-1)]
        ),
    )
    with pytest.raises(DataQualityError, match="'primary_keys' with 2 violation"):
        retail_dataset(spark, input_dir, tmp_path / "out", STRICT_SETTINGS)
    with pytest.raises(DataQualityError, match="primary_keys"):
        validation_gate(spark, input_dir, STRICT_SETTINGS)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "row, named",
    [
        (make_sale(DAY, "S404"), r"'foreign_keys'.*sales\.store_id = 'S404' in 1 row"),
        (make_sale(DAY, None), r"'missing_values'.*sales\.store_id is missing"),
        (
            make_sale(DAY, off_by=2),
            r"'revenue'.*sales\.revenue = 52.0 for 'P1' in 'S1'",
        ),
    ],
)
def test_strict_mode_error_includes_table_column_and_value(spark, tmp_path, row, named):
    with pytest.raises(DataQualityError, match=named):
        validation_gate(
            spark,
            made_up.write_tables(tmp_path, made_up.make_clean_tables([row])),
            STRICT_SETTINGS,
        )


def test_missing_column_fails_build_and_is_reported_by_validation_gate(spark, tmp_path):
    input_dir = made_up.write_tables(tmp_path, made_up.make_clean_tables([]))
    sales = made_up.to_arrow_table(SALES, [make_sale(DAY)])
    pq.write_table(
        sales.drop_columns("revenue"), tmp_path / "sales_transaction.parquet"
    )
    with pytest.raises(MissingInputError, match="revenue"):
        retail_dataset(spark, input_dir)
    failed_checks_df = validation_gate(spark, input_dir).where("NOT passed")
    assert to_sorted_tuples(
        failed_checks_df, "check_name", "violations", "stops_build"
    ) == [
        ("missing_values", 1, False),
        ("required_columns", 1, True),
    ]


def test_build_with_unaccounted_rows_is_not_marked_complete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cleaning,
        "left_out_sales",
        lambda screened_df, duplicates_df: screened_df.limit(0),
    )
    input_dir = made_up.write_tables(
        tmp_path / "in", made_up.make_clean_tables([make_sale(DAY)] * 2)
    )
    with pytest.raises(DataQualityError, match="unaccounted_rows"):
        retail_dataset(spark, input_dir, tmp_path / "out")
    assert not DATASET_STAGE.table(
        Workspace(spark, input_dir, tmp_path / "out")
    ).is_complete()


def test_output_table_checks_detect_injected_errors(chain_dataset, chain_features):
    corrupted_df = chain_dataset.limit(1).withColumns(
        {"category": lit(""), "revenue_diff": lit(0.02)}
    )
    assert dict(
        to_sorted_tuples(
            run_dataset_checks(chain_dataset.union(corrupted_df)),
            "check_name",
            "violations",
        )
    ) == {
        "absent_columns": 0,
        "missing_cells": 1,
        "duplicate_rows": 1,
        "unreconciled_rows": 1,
    }
    assert dict(
        to_sorted_tuples(
            run_feature_checks(chain_features.limit(2).drop("lag_30")),
            "check_name",
            "violations",
        )
    ) == {
        "absent_columns": 1,
        "missing_cells": 2,
        "duplicate_rows": 0,
    }
