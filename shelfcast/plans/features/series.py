"""Daily and weekly views of each series, anomaly reports and forecast inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.history import HISTORY_ROWS
from shelfcast.operators.features import with_history_features
from shelfcast.operators.forecasting import (
    build_future_days,
    build_next_day_features,
    get_series_tails,
)
from shelfcast.operators.series import (
    find_date_gaps,
    compute_recent_demand,
    fill_missing_days,
    get_max_date,
    compute_weekly_totals,
)
from shelfcast.operators.unusual_days import find_bulk_orders, find_zero_sales_runs
from shelfcast.plans.preparation.dataset import (
    load_dataset,
    get_last_sales_date,
    load_latest_dataset_rows,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import materialize


def daily_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing dates so that every series has one row per calendar day."""
    workspace = Workspace(spark, input_dir, output_dir)
    return fill_missing_days(load_dataset(workspace), get_last_sales_date(workspace))


def gap_filled_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute lags and rolling statistics by calendar day for sparse sales, treating missing days as zero."""
    return with_history_features(
        daily_panel(spark, input_dir, output_dir).drop("promotion_id", "revenue")
    )


def series_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find date gaps that misalign row-based lags with calendar days."""
    workspace = Workspace(spark, input_dir, output_dir)
    return find_date_gaps(load_dataset(workspace), get_last_sales_date(workspace))


def weekly_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each series by week, the grain used for order planning, with the week-over-week change."""
    return compute_weekly_totals(load_dataset(Workspace(spark, input_dir, output_dir)))


def recent_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the mean and peak daily demand of each series over the last 30 days."""
    workspace = Workspace(spark, input_dir, output_dir, settings)
    return compute_recent_demand(
        load_dataset(workspace), get_last_sales_date(workspace), settings.recent_days
    )


def next_step_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each series' initial forecast state: its last 30 quantities and its next-day features."""
    return build_next_day_features(
        get_series_tails(
            load_latest_dataset_rows(
                Workspace(spark, input_dir, output_dir), HISTORY_ROWS
            )
        )
    )


def future_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate rows for the next seven days of each series, with all model inputs that are known in advance."""
    latest_rows = materialize(
        load_latest_dataset_rows(Workspace(spark, input_dir, output_dir, settings), 1)
    )
    return build_future_days(
        latest_rows, get_max_date(latest_rows), settings.horizon_days
    )


def bulk_order_days(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the rare bulk orders that inflate a series' lag and rolling features."""
    return find_bulk_orders(load_dataset(Workspace(spark, input_dir, output_dir)))


def empty_shelf_spells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find likely stockouts (zero-sales runs in series that normally sell) and estimate the lost sales."""
    return find_zero_sales_runs(load_dataset(Workspace(spark, input_dir, output_dir)))
