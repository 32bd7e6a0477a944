"""Detection of sales spikes and zero-sales runs. Lookback windows are measured in rows, not calendar days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from shelfcast.functions.history import HISTORY_ROWS
from shelfcast.operators.series import series_window
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY


def find_bulk_orders(
    dataset: DataFrame, spike_factor: float = 3.5, min_excess_qty: int = 20
) -> DataFrame:
    """Find rows whose quantity is an outlier relative to the median of the previous 30 rows.

    The quantity must be over ``spike_factor`` times the median and at least ``min_excess_qty`` above it.
    ``affected_rows`` counts the later rows whose lookback window includes the outlier, and ``affects_forecast``
    is true if the first forecast day's window includes it.
    """
    window = series_window()
    qty = col("qty")
    median_qty = col("usual_qty")
    with_history = dataset.withColumns(
        {
            "history": collect_list(qty).over(window.rowsBetween(-HISTORY_ROWS, -1)),
            "later_rows": count("*").over(Window.partitionBy(*SERIES_KEY))
            - row_number().over(window),
        }
    )
    median_expr = (
        col("history")[(HISTORY_ROWS - 1) // 2] + col("history")[HISTORY_ROWS // 2]
    ) / 2
    return (
        with_history.where((size("history") == HISTORY_ROWS) & (qty >= min_excess_qty))
        .withColumn("history", sort_array("history"))
        .withColumn("usual_qty", median_expr)
        .where((qty > spike_factor * median_qty) & (qty >= median_qty + min_excess_qty))
        .select(
            *SERIES_DAY_KEY,
            "promotion_id",
            "qty",
            "usual_qty",
            (qty - median_qty).alias("excess_qty"),
            least("later_rows", lit(HISTORY_ROWS)).cast("int").alias("affected_rows"),
            (col("later_rows") < HISTORY_ROWS).alias("affects_forecast"),
        )
    )


def find_zero_sales_runs(dataset: DataFrame, min_lost_qty: int = 10) -> DataFrame:
    """Find runs of consecutive zero-sales rows with estimated lost sales of at least ``min_lost_qty`` units.

    Lost sales are estimated from the mean quantity of the 30 rows before each run.
    """
    window = series_window()
    with_run_ids = dataset.withColumns(
        {
            "spell": count_if(col("qty") != 0).over(window),
            "earlier_rows": row_number().over(window) - 1,
            "earlier_qty": F.sum("qty").over(window.rowsBetween(-HISTORY_ROWS, -1)),
            "is_last": lead("date").over(window).isNull(),
        }
    )
    zero_runs = (
        with_run_ids.where("qty = 0")
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min(struct("date", "earlier_rows", "earlier_qty", "unit_price")).alias(
                "start"
            ),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("zero_days"),
            F.max("is_last").alias("is_open"),
        )
    )
    lost_qty = col("zero_days") * col("start.earlier_qty") / HISTORY_ROWS
    return zero_runs.where(
        (col("start.earlier_rows") >= HISTORY_ROWS) & (lost_qty >= min_lost_qty)
    ).select(
        *SERIES_KEY,
        col("start.date").alias("start_date"),
        "end_date",
        "zero_days",
        (col("start.earlier_qty") / HISTORY_ROWS).alias("usual_qty"),
        lost_qty.alias("lost_qty"),
        (lost_qty * col("start.unit_price")).alias("lost_revenue"),
        "is_open",
    )
