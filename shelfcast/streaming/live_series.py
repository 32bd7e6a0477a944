"""Streaming jobs that maintain per-series state as sales arrive: next-day features and remaining stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.history import HISTORY_ROWS, history_features
from shelfcast.operators.cleaning import get_valid_sales, deduplicate_sales
from shelfcast.operators.series import get_latest_rows
from shelfcast.operators.stock import sales_since_count, stock_positions, usable_stock
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SALES, SALES_PRECEDENCE, SERIES_KEY, SERIES_DAY_KEY, STOCK
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import materialize, working_folder
from shelfcast.streaming.runner import Stream


def stream_next_step_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each series' next-day lag and rolling features as sales arrive, ready for scoring.

    Each row of ``live_features/series`` holds the deduplicated sales for the series' 30 latest dates. No other
    state is needed: dates are never deleted, so one that has left the window cannot re-enter it.
    """
    stream = Stream(Workspace(spark, input_dir, output_dir, settings), "live_features")
    state_table = stream.table("series", SERIES_KEY)
    master_data = stream.static_masters()

    def process_batch(sales_df: DataFrame, _: int) -> None:
        latest_days_df = _get_latest_days(get_valid_sales(sales_df, master_data))
        with working_folder(spark) as work_dir:
            if state_table.is_complete():
                incoming_df = materialize(latest_days_df, work_dir)
                existing_df = state_table.read(
                    matching=incoming_df.select(*SERIES_KEY)
                ).select(*SERIES_KEY, inline("days"))
                latest_days_df = _get_latest_days(
                    existing_df.unionByName(incoming_df).repartition(*SERIES_KEY)
                )
            state_table.upsert(_build_series_states(latest_days_df))

    stream.run(stream.read(SALES), process_batch)
    return state_table.read().drop("days")


def stream_stock_position(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Subtract incoming sales from stock counts, and flag the series that have sold out since their count.

    Only sales after a stock count are stored, in a ledger table. The series affected by a batch are recomputed from
    it and upserted into ``live_stock/positions``, so a correction can change or clear a sold-out date.
    """
    workspace = Workspace(spark, input_dir, output_dir, settings)
    stream = Stream(workspace, "live_stock")
    ledger_table = stream.table("ledger", SERIES_DAY_KEY, SALES_PRECEDENCE)
    positions_table = stream.table("positions", SERIES_KEY)
    stock_df = materialize(
        usable_stock(workspace.inputs.read(STOCK)).where(isnotnull("inventory_date"))
    )
    master_data = stream.static_masters()

    def process_batch(sales_df: DataFrame, _: int) -> None:
        incoming_df = ledger_table.upsert(
            deduplicate_sales(
                sales_since_count(get_valid_sales(sales_df, master_data), stock_df)
            )
        )
        affected_df = (
            stock_df.join(incoming_df, SERIES_KEY, "left_semi")
            if positions_table.is_complete()
            else stock_df
        )
        positions_table.upsert(
            stock_positions(
                affected_df, ledger_table.read(matching=affected_df.select(*SERIES_KEY))
            )
        )

    stream.run(stream.read(SALES), process_batch)
    return positions_table.read()


def _get_latest_days(valid_df: DataFrame) -> DataFrame:
    return get_latest_rows(deduplicate_sales(valid_df), HISTORY_ROWS)


def _build_series_states(latest_days_df: DataFrame) -> DataFrame:
    """Return one row per series with its ``days`` array and, once that has 30 entries, its next-day features."""
    full_history = when(
        col("history_rows") == HISTORY_ROWS, col("days.qty").cast("array<double>")
    )
    return (
        latest_days_df.groupBy(*SERIES_KEY)
        .agg(
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("history_rows"),
            sort_array(collect_list(struct("date", *SALES_PRECEDENCE))).alias("days"),
        )
        .withColumn("history", full_history)
        .withColumns(history_features())
        .drop("history")
    )
