"""Sales reports by period, category and store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.factors import fit_demand_factors
from shelfcast.operators import sales_analysis
from shelfcast.operators.assortment import get_top_products
from shelfcast.operators.masters import count_usable_masters
from shelfcast.operators.table_checks import profile_table
from shelfcast.plans.preparation.dataset import (
    DATASET_STAGE,
    load_dataset,
    log_dataset_summary,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES_DAY_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.folders import materialize

log = logging.getLogger(__name__)


def sales_analysis_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the data for all eight sales charts in one run, and write each chart's table under ``charts``.

    Reads the stored dataset, building it first if missing. Data quality issues are logged but do not fail the job.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    dataset = DATASET_STAGE.load(workspace)
    daily_totals, profile, _ = run_concurrently(
        spark,
        [
            lambda: materialize(
                sales_analysis.compute_daily_totals(
                    dataset, "store_type", "category", "has_promo"
                )
            ),
            lambda: profile_table(dataset, SERIES_DAY_KEY).first(),
            lambda: log_dataset_summary(dataset),
        ],
    )
    log.info(
        "dataset: %d missing cells, %d rows with a repeated key",
        profile.missing_cells,
        profile.duplicate_rows,
    )
    charts = sales_analysis.build_chart_tables(daily_totals, get_top_products(dataset))
    stored_charts = workspace.store_all(
        {f"charts/{name}": df for name, df in charts.items()}
    )
    return sales_analysis.unpivot_chart_tables(
        dict(zip(charts, stored_charts.values()))
    )


def dataset_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary metrics for the cleaned sales data, including average daily sales."""
    return sales_analysis.compute_summary_metrics(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def master_data_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the usable products, categories, stores by type and promotions."""
    return count_usable_masters(Workspace(spark, input_dir).masters)


def monthly_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue and units sold by month."""
    return sales_analysis.compute_monthly_totals(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def category_performance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare product categories by revenue, units and share of revenue."""
    return sales_analysis.compute_category_totals(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def store_type_performance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare store types by revenue and units."""
    return sales_analysis.compute_store_type_totals(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def weekend_uplift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare weekends with weekdays by total and by average daily sales, and compute the uplift."""
    return sales_analysis.compare_weekend_sales(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def category_seasonality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot units sold by category and month of year to show each category's seasonality."""
    return sales_analysis.compute_seasonality(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def demand_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate demand by store type, category, quarter and promotion, with all subtotals, for dashboards."""
    return sales_analysis.compute_cube_totals(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def year_over_year_growth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute year-over-year growth per store and month, using only products sold in both periods."""
    return sales_analysis.compute_like_for_like_growth(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def demand_factors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit separate seasonal, weekend and per-promotion demand effects to replace the planners' manual estimates."""
    return fit_demand_factors(load_dataset(Workspace(spark, input_dir, output_dir)))
