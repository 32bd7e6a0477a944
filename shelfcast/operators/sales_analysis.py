"""Sales trends, seasonality and segment comparisons.

Most functions only sum ``qty`` and ``revenue``, so they return the same results for the dataset as for the
much smaller output of ``compute_daily_totals``. Unpartitioned windows only run over aggregated rows: one per
category, store type, day type or promotion status.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    lag,
    quarter,
    row_number,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.aggregates import sum_or_zero, sum_columns
from shelfcast.functions.dates import WEEKDAY, day_type, month_start
from shelfcast.functions.money import percent_change, percent_share
from shelfcast.functions.promotions import WITHOUT_PROMOTION, promo_status
from shelfcast.operators.keys import union_all
from shelfcast.schemas import SERIES_KEY

MONTHS = range(1, 13)
CUBE_DIMENSIONS = ["store_type", "category", "quarter", "has_promo"]


def compute_daily_totals(dataset: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate row count, units and revenue by date and ``dimensions``."""
    return dataset.groupBy("date", *dimensions).agg(
        count("*").alias("row_count"), *sum_columns("qty", "revenue")
    )


def compute_summary_metrics(dataset: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, product and store counts, totals and average daily units."""
    grouped_totals = dataset.groupingSets(
        [["date"], ["product_id"], ["store_id"]], "date", "product_id", "store_id"
    ).agg(count("*").alias("row_count"), *sum_columns("qty", "revenue"))

    def date_level_value(name: str) -> Column:
        return when(isnotnull("date"), col(name))

    return grouped_totals.agg(
        sum_or_zero(date_level_value("row_count")).alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("date").alias("day_count"),
        count("product_id").alias("product_count"),
        count("store_id").alias("store_count"),
        F.sum(date_level_value("qty")).alias("total_qty"),
        F.sum(date_level_value("revenue")).alias("total_revenue"),
    ).withColumn("avg_daily_qty", try_divide("total_qty", "day_count"))


def compute_monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and units by calendar month, with ``date`` set to the first day of the month."""
    monthly_totals = sales.groupBy(month_start().alias("date")).agg(
        *sum_columns("revenue", "qty")
    )
    return monthly_totals.selectExpr(
        "year(date) AS year", "month(date) AS month", "date", "revenue", "qty"
    )


def _revenue_rank(dimension: str) -> Column:
    return row_number().over(Window.orderBy(desc("revenue"), dimension))


def compute_category_totals(sales: DataFrame) -> DataFrame:
    """Compute revenue, units, revenue share and revenue rank for each category."""
    revenue_share = percent_share(
        col("revenue"), F.sum("revenue").over(Window.partitionBy())
    )
    totals = sales.groupBy("category").agg(*sum_columns("revenue", "qty"))
    return totals.withColumns(
        {
            "revenue_share_percent": revenue_share,
            "revenue_rank": _revenue_rank("category"),
        }
    )


def compute_store_type_totals(sales: DataFrame) -> DataFrame:
    """Compute revenue, units and revenue rank for each store type."""
    totals = sales.groupBy("store_type").agg(*sum_columns("revenue", "qty"))
    return totals.withColumn("revenue_rank", _revenue_rank("store_type"))


def _uplift(measure: str, label_col: str, baseline_label: str) -> Column:
    """Return the percent change in ``measure`` relative to the ``baseline_label`` row, or null on that row."""
    is_baseline = col(label_col) == baseline_label
    baseline_value = F.max(when(is_baseline, col(measure))).over(Window.partitionBy())
    return when(~is_baseline, percent_change(col(measure), baseline_value))


def compare_weekend_sales(sales: DataFrame) -> DataFrame:
    """Compare weekend and weekday sales by total and by daily average."""
    daily_totals = sales.groupBy("date").agg(*sum_columns("revenue", "qty"))
    return (
        daily_totals.groupBy(day_type().alias("day_type"))
        .agg(
            count("*").alias("day_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("qty").alias("total_qty"),
            avg("revenue").alias("avg_daily_revenue"),
            avg("qty").alias("avg_daily_qty"),
        )
        .withColumn("uplift_percent", _uplift("avg_daily_qty", "day_type", WEEKDAY))
    )


def compare_promotion_sales(daily_totals: DataFrame) -> DataFrame:
    """Compare promoted and non-promoted sales by total and by average per row.

    Expects the output of ``compute_daily_totals`` grouped by ``has_promo``.
    """
    return (
        daily_totals.groupBy(promo_status().alias("promo_status"))
        .agg(
            *sum_columns("row_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("qty").alias("total_qty"),
        )
        .selectExpr(
            "*",
            "total_revenue / row_count AS avg_revenue",
            "total_qty / row_count AS avg_qty",
        )
        .withColumn(
            "uplift_percent", _uplift("avg_qty", "promo_status", WITHOUT_PROMOTION)
        )
    )


def compute_seasonality(sales: DataFrame) -> DataFrame:
    """Pivot units per category into ``month_1`` to ``month_12``, summed across years. Months with no rows are null."""
    by_month = (
        sales.withColumn("month", F.month("date"))
        .groupBy("category")
        .pivot("month", list(MONTHS))
        .sum("qty")
    )
    return by_month.withColumnsRenamed(
        {str(month): f"month_{month}" for month in MONTHS}
    )


def compute_cube_totals(dataset: DataFrame) -> DataFrame:
    """Aggregate demand over a cube of store type, category, quarter and promotion.

    Rows are pre-aggregated per product, so the cube's 16x row expansion applies to those totals, not the raw sales.
    """
    product_totals = (
        dataset.withColumn("quarter", quarter("date"))
        .groupBy(*CUBE_DIMENSIONS, "product_id")
        .agg(count("*").alias("row_count"), *sum_columns("qty", "revenue"))
    )
    cube = product_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("product_id").alias("product_count"),
        *sum_columns("row_count", "qty", "revenue"),
    )
    return cube.selectExpr(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "row_count",
        "product_count",
        "qty",
        "revenue",
        "qty / row_count AS avg_qty",
    )


def compute_like_for_like_growth(dataset: DataFrame) -> DataFrame:
    """Compute year-over-year growth per store and month, using only products present in both periods."""
    monthly_totals = dataset.groupBy(
        *SERIES_KEY, month_start().alias("month_start")
    ).agg(*sum_columns("qty", "revenue"))
    same_month_window = Window.partitionBy(*SERIES_KEY, F.month("month_start")).orderBy(
        "month_start"
    )
    with_prior = monthly_totals.withColumn(
        "prior", lag(struct("month_start", "qty", "revenue")).over(same_month_window)
    )
    return (
        with_prior.where("year(month_start) = year(prior.month_start) + 1")
        .groupBy("store_id", "month_start")
        .agg(
            count("*").alias("series_count"),
            *sum_columns("qty", "revenue"),
            F.sum("prior.qty").alias("prior_qty"),
            F.sum("prior.revenue").alias("prior_revenue"),
        )
        .withColumns(
            {
                "qty_ratio": try_divide("qty", "prior_qty"),
                "revenue_ratio": try_divide("revenue", "prior_revenue"),
            }
        )
    )


def build_chart_tables(
    daily_totals: DataFrame, top_products: DataFrame
) -> dict[str, DataFrame]:
    """Build the source table for each sales chart from daily totals by store type, category and promotion."""
    monthly_totals = compute_monthly_totals(daily_totals)
    return {
        "monthly_revenue": monthly_totals.drop("qty"),
        "monthly_qty": monthly_totals.drop("revenue"),
        "top_products": top_products,
        "category": compute_category_totals(daily_totals),
        "store_type": compute_store_type_totals(daily_totals),
        "day_type": compare_weekend_sales(daily_totals),
        "promotion": compare_promotion_sales(daily_totals),
        "seasonality": compute_seasonality(daily_totals),
    }


def unpivot_chart_tables(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the plotted values from ``build_chart_tables`` into one table of section, label, measure and amount."""

    def unpivot_section(
        name: str, df: DataFrame, label_expr: str, **measures: str
    ) -> DataFrame:
        measure_exprs = (
            f"double({column}) AS {measure}" for measure, column in measures.items()
        )
        labelled = df.selectExpr(
            f"'{name}' AS section", f"{label_expr} AS label", *measure_exprs
        )
        return labelled.unpivot(
            ["section", "label"], list(measures), "measure", "amount"
        )

    year_month = "date_format(date, 'yyyy-MM')"
    seasonality = (
        charts["seasonality"]
        .unpivot("category", None, "month", "qty")
        .where(isnotnull("qty"))
    )
    return union_all(
        [
            unpivot_section(
                "month", charts["monthly_revenue"], year_month, revenue="revenue"
            ),
            unpivot_section("month", charts["monthly_qty"], year_month, qty="qty"),
            unpivot_section(
                "top_products", charts["top_products"], "product_name", qty="qty"
            ),
            unpivot_section(
                "category", charts["category"], "category", revenue="revenue", qty="qty"
            ),
            unpivot_section(
                "store_type",
                charts["store_type"],
                "store_type",
                revenue="revenue",
                qty="qty",
            ),
            unpivot_section(
                "day_type",
                charts["day_type"],
                "day_type",
                revenue="avg_daily_revenue",
                qty="avg_daily_qty",
            ),
            unpivot_section(
                "promotion",
                charts["promotion"],
                "promo_status",
                revenue="avg_revenue",
                qty="avg_qty",
            ),
            unpivot_section(
                "seasonality",
                seasonality,
                "category || replace(month, 'month')",
                qty="qty",
            ),
        ]
    )
