"""Tests for the outputs that jobs write in addition to the DataFrame they return."""

import logging
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfcast.errors import InsufficientDataError
from shelfcast.operators.features import FEATURE_COLUMNS
from shelfcast.plans.analysis.sales import sales_analysis_report
from shelfcast.plans.modeling.inputs import time_split
from shelfcast.plans.preparation.dataset import DATASET_STAGE
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import Settings
from tests.comparing import assert_same_rows, run_sql_definition


def test_sales_report_writes_one_table_per_chart(spark, chain_dir, chain_output):
    sales_analysis_report(spark, chain_dir, chain_output)
    assert len(list(Path(chain_output, "charts").iterdir())) == 8
    for chart, query_name in [
        ("day_type", "weekend_uplift"),
        ("seasonality", "category_seasonality"),
    ]:
        assert_same_rows(
            spark.read.parquet(f"{chain_output}/charts/{chart}"),
            run_sql_definition(chain_dir, query_name),
        )


def test_sales_report_logs_data_quality_issues_without_failing(
    spark, chain_dataset, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "shelfcast")
    invalid_df = chain_dataset.union(
        chain_dataset.limit(1).withColumn("store_name", lit(""))
    )
    DATASET_STAGE.table(Workspace(spark, tmp_path, tmp_path)).replace(invalid_df)
    assert not sales_analysis_report(spark, tmp_path, tmp_path).isEmpty()
    assert "1 missing cells, 1 rows with a repeated key" in caplog.text


def test_time_split_writes_train_and_test_sets_with_all_columns(
    spark, chain_dir, chain_output, chain_features
):
    time_split(spark, chain_dir, chain_output)
    train_pdf, test_pdf = (
        pd.read_parquet(f"{chain_output}/{split}_rows") for split in ("train", "test")
    )
    assert list(train_pdf.columns) == list(test_pdf.columns) == FEATURE_COLUMNS
    assert len(train_pdf) + len(test_pdf) == chain_features.count()
    assert train_pdf.date.max() < test_pdf.date.min()


@pytest.mark.parametrize("job", [time_split])
def test_jobs_raise_when_holdout_leaves_no_training_data(
    spark, chain_dir, chain_output, job
):
    with pytest.raises(InsufficientDataError):
        job(spark, chain_dir, chain_output, Settings(holdout_days=1000))
