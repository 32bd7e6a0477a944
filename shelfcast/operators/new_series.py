"""Cold-start forecasting for series without a full history, using established series in the same category as peers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import date_literal
from shelfcast.functions.history import HISTORY_ROWS
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY

CATEGORY_DAY_KEY = ["category", "date"]


def forecast_from_peers(
    dataset: DataFrame,
    tails: DataFrame,
    forecast: DataFrame,
    last_date: date | None,
    horizon_days: int,
) -> DataFrame:
    """Forecast the short series in ``tails`` from any daily ``forecast`` of the established series.

    The peers' mean forecast is scaled by ``peer_ratio``: the series' units divided by the peers' mean units on the
    same days. If the ratio or peer forecast is unavailable, the series' own mean is used. Peers are aggregated before
    the join, so its cost does not depend on category size.
    """
    short_series = tails.where(size("tail") < HISTORY_ROWS)
    short_history = short_series.select(*SERIES_KEY, "category", inline("tail"))
    # Subtract the short series from the totals to avoid joining the full dataset to a list of series.
    signed_rows = dataset.select(*CATEGORY_DAY_KEY, "qty", lit(1).alias("rows")).union(
        short_history.select(*CATEGORY_DAY_KEY, -col("qty"), lit(-1))
    )
    peer_means = signed_rows.groupBy(*CATEGORY_DAY_KEY).agg(
        try_divide(F.sum("qty"), F.sum("rows")).alias("level")
    )
    peer_ratios = (
        short_history.join(peer_means, CATEGORY_DAY_KEY, "left")
        .groupBy(*SERIES_KEY, "category")
        .agg(
            count("*").alias("history_rows"),
            avg("qty").alias("own_mean"),
            try_divide(
                F.sum(when(isnotnull("level"), col("qty"))), F.sum("level")
            ).alias("peer_ratio"),
        )
    )
    peer_forecast = forecast.groupBy(*CATEGORY_DAY_KEY).agg(
        count("*").alias("peers"), avg("forecast_qty").alias("peer_mean")
    )
    origin = date_literal(last_date)
    future_df = peer_ratios.withColumn(
        "date", explode(sequence(date_add(origin, 1), date_add(origin, horizon_days)))
    )
    return future_df.join(peer_forecast, CATEGORY_DAY_KEY, "left").select(
        *SERIES_DAY_KEY,
        "history_rows",
        zeroifnull("peers").alias("peer_count"),
        "peer_ratio",
        coalesce(col("peer_ratio") * col("peer_mean"), "own_mean").alias(
            "forecast_qty"
        ),
    )
