"""Recursive multi-step forecasting, where each day's prediction feeds the next day's features.

Days depend on each other, but series are independent. Each series is therefore one row holding its last 30
quantities, and each step is a projection of that row: once the states are initialized, no shuffle or collect is needed.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.functions.aggregates import exact_sum, latest_row_struct
from shelfcast.functions.dates import date_literal
from shelfcast.functions.history import HISTORY_FEATURES, HISTORY_ROWS, history_features
from shelfcast.functions.money import net_unit_price, round_to_cents
from shelfcast.functions.promotions import (
    no_promotion_columns,
    planned_promotion_columns,
)
from shelfcast.operators.features import get_known_future_features
from shelfcast.operators.series import get_latest_rows
from shelfcast.schemas import (
    PRODUCT_COLUMNS,
    PROMOTION_COLUMNS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    STORE_COLUMNS,
)
from shelfcast.sources.folders import materialize

# A predictor is any callable that adds a ``prediction`` column to a DataFrame of features.
Predictor = Callable[[DataFrame], DataFrame]

SERIES_ATTRIBUTES = [
    "store_id",
    "store_name",
    "store_type",
    "product_id",
    "product_name",
    "category",
]
FORECAST_COLUMNS = [
    "date",
    *SERIES_ATTRIBUTES,
    "promotion_id",
    "has_promo",
    "unit_price",
    "forecast_qty",
    "forecast_revenue",
]
SUMMARY_KEY = ["date", "store_type", "category"]

# Materialize the states at this interval to bound the query plan size on long horizons.
DAYS_PER_PLAN = 7


def get_series_tails(dataset: DataFrame, num_rows: int = HISTORY_ROWS) -> DataFrame:
    """Return one row per series with its latest store and product columns and ``tail``, its last ``num_rows`` days in order."""
    return (
        get_latest_rows(dataset, num_rows)
        .groupBy(*SERIES_KEY)
        .agg(
            latest_row_struct(*STORE_COLUMNS, *PRODUCT_COLUMNS),
            F.max("date").alias("last_date"),
            sort_array(collect_list(struct("date", "qty"))).alias("tail"),
        )
        .select(*SERIES_KEY, "latest.*", "last_date", "tail")
    )


def build_initial_states(tails: DataFrame, *origins: Column) -> DataFrame:
    """Return one row per series and ``origin_date`` with the ``history`` as of that date, skipping incomplete histories."""

    def build_origin_struct(origin: Column) -> Column:
        known_rows = size(F.filter("tail.date", lambda day: day <= origin))
        return struct(origin.alias("origin_date"), known_rows.alias("known_rows"))

    history = F.slice("tail.qty", col("known_rows") - HISTORY_ROWS + 1, HISTORY_ROWS)
    return (
        tails.select("*", inline(transform(array(*origins), build_origin_struct)))
        .where(col("known_rows") >= HISTORY_ROWS)
        .withColumn("history", history.cast("array<double>"))
    )


def find_short_series(tails: DataFrame) -> DataFrame:
    """Return the series with too little history to forecast."""
    history_lengths = tails.select(
        *SERIES_KEY, size("tail").alias("history_rows"), "last_date"
    )
    return history_lengths.where(col("history_rows") < HISTORY_ROWS)


def build_next_day_features(tails: DataFrame) -> DataFrame:
    """Return the history and next-row history features of each series with a full history."""
    states = build_initial_states(tails, col("last_date"))
    return states.withColumns(history_features()).select(
        *SERIES_KEY, "last_date", "history", *HISTORY_FEATURES
    )


def build_future_days(
    series: DataFrame, last_date: date | None, horizon_days: int
) -> DataFrame:
    """Expand each row of ``series`` to the ``horizon_days`` after ``last_date`` and add the known-future features."""
    origin = date_literal(last_date)
    future_dates = explode(
        sequence(date_add(origin, 1), date_add(origin, horizon_days))
    )
    future_df = series.select(
        future_dates.alias("date"), *SERIES_KEY, *STORE_COLUMNS, *PRODUCT_COLUMNS
    )
    return future_df.withColumns(no_promotion_columns()).withColumns(
        get_known_future_features()
    )


def build_next_day_inputs(tails: DataFrame, last_date: date | None) -> DataFrame:
    """Build all model inputs for the day after ``last_date``, for each series with a full history."""
    next_day = _with_horizon_day(
        build_initial_states(tails, date_literal(last_date)), 1, no_promotion_columns()
    )
    return next_day.withColumns({**get_known_future_features(), **history_features()})


def _with_horizon_day(
    states: DataFrame, horizon_day: Column | int, promo_cols: Mapping[str, Column]
) -> DataFrame:
    return states.withColumn("date", date_add("origin_date", horizon_day)).withColumns(
        promo_cols
    )


def forecast_recursively(
    states: DataFrame,
    predict: Predictor,
    horizon_days: int,
    promo_cols: Mapping[str, Column],
) -> DataFrame:
    """Return one row per state and ``horizon_day``, with its ``date``, promotion columns and ``forecast_qty``.

    Each prediction is clipped at 0 and rounded to two decimals before it is appended to the next day's history.
    """
    passthrough_cols = [name for name in states.columns if name != "history"]
    features = {**get_known_future_features(), **history_features()}
    # Use concat: with array_append, Spark's generated code for seven days is too large for the JVM to compile.
    updated_history = concat(
        "history", array(round_to_cents(greatest("prediction", lit(0.0))))
    ).alias("history")
    for day in range(1, horizon_days + 1):
        states = predict(
            _with_horizon_day(states, day, promo_cols).withColumns(features)
        ).select(*passthrough_cols, updated_history)
        if day % DAYS_PER_PLAN == 0 and day < horizon_days:
            states = materialize(states)
    forecasts = F.slice("history", -horizon_days, horizon_days)
    daily_df = states.select(
        *passthrough_cols, posexplode(forecasts).alias("step", "forecast_qty")
    )
    return _with_horizon_day(
        daily_df.withColumn("horizon_day", col("step") + 1).drop("step"),
        col("horizon_day"),
        promo_cols,
    )


def _forecast_revenue() -> Column:
    return round_to_cents(expr("forecast_qty * net_unit_price"))


def compute_daily_forecast(
    tails: DataFrame, last_date: date | None, predict: Predictor, horizon_days: int
) -> DataFrame:
    """Forecast units and revenue per series for the ``horizon_days`` after ``last_date``, assuming no promotion."""
    daily_df = forecast_recursively(
        build_initial_states(tails, date_literal(last_date)),
        predict,
        horizon_days,
        no_promotion_columns(),
    )
    return daily_df.withColumn("forecast_revenue", _forecast_revenue()).select(
        *FORECAST_COLUMNS
    )


def compute_scenario_forecast(
    tails: DataFrame,
    last_date: date | None,
    predict: Predictor,
    horizon_days: int,
    planned_promotions: DataFrame,
) -> DataFrame:
    """Forecast with ``planned_promotions`` (at most one per ``date``) alongside the no-promotion baseline.

    Each series gets one initial state per scenario, so both scenarios run in a single pass with separate histories.
    """
    map_entry = struct("date", struct("promotion_id", *PROMOTION_COLUMNS))
    promotions_by_date = planned_promotions.agg(
        map_from_entries(collect_list(map_entry))
    ).scalar()
    states = (
        build_initial_states(tails, date_literal(last_date))
        .withColumn("is_planned", explode(lit([False, True])))
        .withColumn("planned_promotions", when(col("is_planned"), promotions_by_date))
    )
    daily_df = forecast_recursively(
        states, predict, horizon_days, planned_promotion_columns()
    )
    scenario = struct(
        "promotion_id", "discount_percent", net_unit_price().alias("net_unit_price")
    )
    return (
        daily_df.groupBy(*SERIES_DAY_KEY)
        .agg(
            max_by(scenario, "is_planned").alias("scenario"),
            min_by("forecast_qty", "is_planned").alias("base_forecast_qty"),
            max_by("forecast_qty", "is_planned").alias("forecast_qty"),
        )
        .select(*SERIES_DAY_KEY, "scenario.*", "base_forecast_qty", "forecast_qty")
        .withColumn("forecast_revenue", _forecast_revenue())
    )


def summarize_forecast(forecast: DataFrame) -> DataFrame:
    """Aggregate a daily forecast by date, store type and category."""
    return forecast.groupBy(*SUMMARY_KEY).agg(
        exact_sum("forecast_qty").alias("forecast_qty"),
        exact_sum("forecast_revenue").alias("forecast_revenue"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("store_id").alias("store_count"),
    )


def compute_horizon_totals(forecast: DataFrame) -> DataFrame:
    """Aggregate a daily forecast per series over the full horizon."""
    return (
        forecast.groupBy(*SERIES_ATTRIBUTES, "unit_price")
        .agg(
            F.min("date").alias("forecast_start_date"),
            F.max("date").alias("forecast_end_date"),
            exact_sum("forecast_qty").alias("forecast_qty"),
            exact_sum("forecast_revenue").alias("forecast_revenue"),
        )
        .withColumn(
            "forecast_days", datediff("forecast_end_date", "forecast_start_date") + 1
        )
    )


def compute_forecast_metrics(forecast: DataFrame) -> DataFrame:
    """Return a single row with the row count, date range and totals of a daily forecast."""
    return forecast.agg(
        count("*").alias("forecast_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        coalesce(exact_sum("forecast_qty"), lit(0.0)).alias("total_forecast_qty"),
        coalesce(exact_sum("forecast_revenue"), lit(0.0)).alias(
            "total_forecast_revenue"
        ),
    )
