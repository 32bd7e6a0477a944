"""Promotion activity and effectiveness reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import promotion_analysis
from shelfcast.operators.sales_analysis import (
    compute_daily_totals,
    compare_promotion_sales,
)
from shelfcast.plans.preparation.dataset import load_dataset
from shelfcast.plans.workspace import Workspace
from shelfcast.sources.folders import materialize


def active_promotions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the promotions active on each day, with their sales for that day."""
    workspace = Workspace(spark, input_dir, output_dir)
    daily_totals = materialize(
        compute_daily_totals(load_dataset(workspace), "promotion_id")
    )
    return promotion_analysis.get_active_promotions(
        daily_totals, workspace.masters.promotions
    )


def promotion_uplift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare promoted and non-promoted sales by total and by average per row, and compute the uplift."""
    return compare_promotion_sales(
        compute_daily_totals(
            load_dataset(Workspace(spark, input_dir, output_dir)), "has_promo"
        )
    )


def weekday_promotion_effect(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare daily promoted and non-promoted volume on weekdays only, to control for the weekend effect."""
    return promotion_analysis.compute_weekday_effect(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def campaign_lift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each promotion's units and revenue against the non-promoted sales of the same series just before it."""
    return promotion_analysis.compute_lift_over_baseline(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def promotion_window_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find sales that received a promotion's discount outside its date range."""
    return promotion_analysis.find_sales_outside_promotion(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )
