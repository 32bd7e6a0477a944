"""Daily promotion calendar and analysis of promotion effects on sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from shelfcast.functions.aggregates import sum_columns
from shelfcast.functions.dates import date_literal, is_weekend
from shelfcast.functions.money import percent_change
from shelfcast.functions.promotions import has_promo, is_within_promotion
from shelfcast.operators.sales_analysis import compute_daily_totals
from shelfcast.schemas import SERIES_KEY


def explode_promotion_days(
    promotions: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Explode each promotion into one row per active ``date`` between ``first_day`` and ``last_day``.

    This lets callers use an equi-join on the date instead of a range join.
    """
    start = greatest("promo_start_date", first_day)
    end = least("promo_end_date", last_day)
    overlapping = promotions.where(
        (col("promo_start_date") <= last_day) & (col("promo_end_date") >= first_day)
    )
    return overlapping.withColumn("date", explode(sequence(start, end)))


def get_active_promotions(daily_totals: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each day's active promotions and their sales, given ``compute_daily_totals`` output by promotion."""
    first_day, last_day = daily_totals.agg(F.min("date"), F.max("date")).first()
    return (
        explode_promotion_days(
            promotions, date_literal(first_day), date_literal(last_day)
        )
        .join(daily_totals, ["date", "promotion_id"], "left")
        .selectExpr(
            "date",
            "promotion_id",
            "promotion_name",
            "discount_percent",
            "coalesce(row_count, 0) AS series_count",
            "coalesce(qty, 0) AS qty",
        )
    )


def get_best_planned_promotions(
    promotions: DataFrame, last_date: date | None, horizon_days: int
) -> DataFrame:
    """Return the promotion with the highest discount for each promoted day in the ``horizon_days`` after ``last_date``."""
    origin = date_literal(last_date)
    promo_days = explode_promotion_days(
        promotions.where(has_promo()),
        date_add(origin, 1),
        date_add(origin, horizon_days),
    )
    discount_window = Window.partitionBy("date").orderBy(
        desc("discount_percent"), "promotion_id"
    )
    return (
        promo_days.withColumn("place", row_number().over(discount_window))
        .where("place = 1")
        .drop("place")
    )


def compute_weekday_effect(dataset: DataFrame) -> DataFrame:
    """Compare mean daily units with and without a promotion, Monday to Friday."""
    daily_totals = compute_daily_totals(dataset.where(~is_weekend()), "has_promo")
    promo_avg = avg(when(col("has_promo"), col("qty")))
    no_promo_avg = avg(when(~col("has_promo"), col("qty")))
    return daily_totals.agg(
        promo_avg.alias("promo_avg_daily_qty"),
        no_promo_avg.alias("no_promo_avg_daily_qty"),
        percent_change(promo_avg, no_promo_avg).alias("effect_percent"),
    )


def find_sales_outside_promotion(dataset: DataFrame) -> DataFrame:
    """Return the sales that received a promotion's discount before its start date or after its end date."""
    return dataset.where(col("has_promo") & ~is_within_promotion()).selectExpr(
        "date",
        *SERIES_KEY,
        "promotion_id",
        "qty",
        "IF(date < promo_start_date, 'early', 'late') AS timing",
        "greatest(datediff(promo_start_date, date), datediff(date, promo_end_date)) AS days_outside",
        "qty * unit_price * discount_percent / 100 AS discount_given",
    )


def compute_lift_over_baseline(
    dataset: DataFrame, baseline_days: int = 30
) -> DataFrame:
    """Compare each promotion's sales with the same series' non-promoted sales in the preceding ``baseline_days``.

    Rows for each series and promotion are aggregated into one row dated on the promotion's start date. A range
    window over the series then computes its baseline, which avoids a self-join of promoted rows to earlier ones.
    """
    is_promoted = col("has_promo")
    aggregated_df = (
        dataset.where(~is_promoted | is_within_promotion())
        .withColumn(
            "day",
            unix_date(
                when(is_promoted, col("promo_start_date")).otherwise(col("date"))
            ),
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "day", "promotion_id", "has_promo", "discount_percent")
        .agg(
            count("*").alias("row_count"),
            F.sum("unit_price").alias("summed_price"),
            *sum_columns("qty", "revenue"),
        )
    )
    baseline_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("day").rangeBetween(-baseline_days, -1)
    )
    return (
        aggregated_df.withColumn(
            "baseline", avg(when(~is_promoted, col("qty"))).over(baseline_window)
        )
        .where(is_promoted & isnotnull("baseline"))
        .groupBy("promotion_id", "discount_percent")
        .agg(
            count("*").alias("series_count"),
            *sum_columns("row_count", "qty", "revenue"),
            expr("sum(baseline * row_count) AS baseline_qty"),
            expr("sum(baseline * summed_price) AS baseline_revenue"),
        )
        .withColumns(
            {
                "qty_ratio": try_divide("qty", "baseline_qty"),
                "revenue_ratio": try_divide("revenue", "baseline_revenue"),
            }
        )
    )
