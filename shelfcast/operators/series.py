"""Time series operations: gap detection and filling, weekly aggregation and recent demand."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    unix_date,
    when,
)

from shelfcast.functions.aggregates import latest_row_struct
from shelfcast.functions.dates import (
    date_literal,
    trailing_window_start,
    is_in_months,
    month_start,
    week_start,
)
from shelfcast.schemas import NO_PROMOTION_ID, SERIES_KEY


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date.

    Clean data has at most one row per series and day, so partition size is bounded by the date range.
    """
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def get_max_date(df: DataFrame, column: Column | str = "date") -> date | None:
    """Return the latest date in ``column``, or ``None`` if ``df`` is empty."""
    return df.agg(F.max(column)).first()[0]


def in_months_of(df: DataFrame) -> Column:
    """Return a predicate matching the months present in ``df``. The distinct months are few enough to collect."""
    return is_in_months(sorted(df.agg(collect_set(month_start())).first()[0]))


def get_latest_rows(df: DataFrame, rows_per_series: int) -> DataFrame:
    """Return the latest rows of each series. The result stays partitioned by series for downstream aggregations."""
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
    return (
        df.withColumn("_place", row_number().over(latest_first))
        .where(col("_place") <= rows_per_series)
        .drop("_place")
    )


def _day_before_next_row(last_date: date | None) -> Column:
    return coalesce(
        date_sub(lead("date").over(series_window()), 1), date_literal(last_date)
    )


def fill_missing_days(dataset: DataFrame, last_date: date | None) -> DataFrame:
    """Return one row per day from each series' first date to ``last_date``, filling missing days with zero sales.

    Each row is exploded over the missing days that follow it, avoiding a cross join of dates, stores and products.
    """
    exploded = dataset.withColumn("until", _day_before_next_row(last_date)).withColumn(
        "day", explode(sequence(unix_date("date"), unix_date("until")))
    )
    is_filled = col("day") > unix_date("date")
    fill_values = {"promotion_id": NO_PROMOTION_ID, "qty": 0, "revenue": 0.0}
    return exploded.select(
        date_from_unix_date("day").alias("date"),
        *SERIES_KEY,
        *(
            when(is_filled, value).otherwise(col(name)).alias(name)
            for name, value in fill_values.items()
        ),
        is_filled.alias("is_filled"),
    )


def find_date_gaps(dataset: DataFrame, last_date: date | None) -> DataFrame:
    """Find each run of consecutive missing days between a series' first date and ``last_date``."""
    candidate_gaps = dataset.select(
        *SERIES_KEY,
        date_add("date", 1).alias("gap_start"),
        _day_before_next_row(last_date).alias("gap_end"),
    )
    return candidate_gaps.where("gap_start <= gap_end").withColumns(
        {
            "gap_days": datediff("gap_end", "gap_start") + 1,
            "is_open": col("gap_end") == date_literal(last_date),
        }
    )


def compute_recent_demand(
    dataset: DataFrame, last_date: date | None, lookback_days: int
) -> DataFrame:
    """Compute mean and peak daily quantity for each series with rows in the ``lookback_days`` up to ``last_date``."""
    return (
        dataset.where(col("date") >= trailing_window_start(last_date, lookback_days))
        .groupBy(*SERIES_KEY)
        .agg(
            latest_row_struct("store_name", "product_name", "category", "unit_price"),
            count("*").alias("day_count"),
            avg("qty").alias("recent_avg_daily_qty"),
            F.max("qty").alias("recent_max_daily_qty"),
        )
        .select(
            *SERIES_KEY,
            "latest.*",
            "day_count",
            "recent_avg_daily_qty",
            "recent_max_daily_qty",
        )
    )


def compute_weekly_totals(dataset: DataFrame) -> DataFrame:
    """Aggregate each series by Monday-to-Sunday week, with the change in units from the previous calendar week."""
    weekly_totals = dataset.groupBy(*SERIES_KEY, week_start().alias("week_start")).agg(
        count("*").alias("day_count"),
        count_if("has_promo").alias("promo_days"),
        F.sum("qty").alias("qty"),
        F.sum("revenue").alias("revenue"),
    )
    week_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7
    return weekly_totals.withColumn(
        "qty_change", when(is_consecutive, col("qty") - lag("qty").over(week_window))
    )
