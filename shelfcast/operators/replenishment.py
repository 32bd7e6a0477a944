"""Replenishment beyond the weekly order plan: inter-store transfers and reorder policy backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    get,
    greatest,
    lead,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shelfcast.functions.aggregates import exact_sum
from shelfcast.functions.dates import date_literal
from shelfcast.functions.promotions import no_promotion_columns
from shelfcast.functions.stock import NEED_ORDER, OVERSTOCK_RISK, recommended_stock
from shelfcast.operators.forecasting import (
    Predictor,
    forecast_recursively,
    build_initial_states,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import ReorderPolicy

LEAD_DAYS = (0, 3, 7)


def plan_store_transfers(order_plan: DataFrame) -> DataFrame:
    """Plan per-product transfers from overstocked stores to stores that need an order.

    Allocation is greedy: the largest shortfall is filled from the largest surplus first. Cumulative sums of surpluses
    and shortfalls define interval endpoints, and each interval between consecutive endpoints is one transfer. This
    needs one sort of a product's rows, bounded by the number of stores, and no join of source to destination stores.
    """
    is_source = col("stock_status") == OVERSTOCK_RISK
    surplus_qty = expr("current_inventory_qty - recommended_stock_qty")
    units = when(is_source, surplus_qty).otherwise(col("recommended_order_qty"))
    priority_window = Window.partitionBy("product_id", "stock_status").orderBy(
        units.desc(), "store_id"
    )
    eligible_stores = order_plan.where(
        is_source | (col("stock_status") == NEED_ORDER)
    ).repartition("product_id")
    cumulative_df = eligible_stores.withColumn(
        "end", F.sum(units).over(priority_window)
    )

    descending_window = Window.partitionBy("product_id").orderBy(desc("end"))
    product_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    store_endpoint = struct("end", "store_id")
    intervals = cumulative_df.withColumns(
        {
            "giver": F.min(when(is_source, store_endpoint)).over(descending_window),
            "taker": F.min(when(~is_source, store_endpoint)).over(descending_window),
            "all_spare": F.max(when(is_source, col("end"))).over(product_window),
            "transfer_qty": col("end") - lead("end", 1, 0).over(descending_window),
        }
    )
    return intervals.where(
        "transfer_qty > 0 AND giver IS NOT NULL AND taker IS NOT NULL"
    ).selectExpr(
        "product_id",
        "giver.store_id AS from_store_id",
        "taker.store_id AS to_store_id",
        "transfer_qty",
        "transfer_qty * unit_price AS transfer_value",
        "greatest(taker.end - all_spare, 0) AS remaining_order_qty",
    )


def simulate_orders(
    tails: DataFrame,
    last_date: date | None,
    predict: Predictor,
    horizon_days: int,
    num_origins: int,
    policy: ReorderPolicy,
    lead_days: Sequence[int] = LEAD_DAYS,
) -> DataFrame:
    """Backtest ``policy`` on past sales, reporting demand, lost sales, orders and stock per series and lead time.

    There are ``num_origins`` forecast origins, one horizon apart. Opening stock is the recommended stock at the first.
    At the end of each later origin day, an order raises on-hand plus on-order stock to that day's recommendation and
    arrives ``lead_days`` after the next morning. ``tails`` must hold ``num_origins * horizon_days`` rows in addition
    to a full history.
    """
    num_days = num_origins * horizon_days
    start_date = date_sub(date_literal(last_date), num_days)
    states = build_initial_states(
        tails, *(date_add(start_date, i * horizon_days) for i in range(num_origins))
    )
    targets = (
        forecast_recursively(
            states.drop("tail"), predict, horizon_days, no_promotion_columns()
        )
        .groupBy(*SERIES_KEY, "origin_date")
        .agg(exact_sum("forecast_qty").alias("forecast_qty"))
        .withColumn("target", recommended_stock(lit(policy.safety_percent)))
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("origin_date", "target")))["target"].alias(
                "targets"
            )
        )
        .where(size("targets") == num_origins)
    )
    series = targets.join(
        tails.select(*SERIES_KEY, map_from_entries("tail").alias("sales")), SERIES_KEY
    )
    scenarios = series.withColumn("lead_days", explode(lit(list(lead_days))))
    return scenarios.withColumn(
        "books", _simulate_inventory(start_date, num_days, horizon_days)
    ).selectExpr(
        *SERIES_KEY,
        "lead_days",
        "books.demand AS demand_qty",
        "books.lost AS lost_qty",
        "books.ordered AS ordered_qty",
        "int(books.stockout_days) AS stockout_days",
        f"books.stock_days / {num_days} AS avg_stock",
        "books.stock AS end_stock",
        "books.undelivered AS on_order_qty",
    )


def _simulate_inventory(start_date: Column, num_days: int, horizon_days: int) -> Column:
    """Simulate inventory for ``num_days`` after ``start_date`` from a row's ``targets``, ``sales`` and ``lead_days``."""

    def simulate_day(state: Column, day: Column) -> Column:
        received_qty = zeroifnull(get(state["orders"], day - col("lead_days") - 2))
        demand = zeroifnull(try_element_at("sales", date_add(start_date, day)))
        balance = state["stock"] + received_qty - demand
        stock = greatest(balance, lit(0))
        on_order_qty = state["undelivered"] - received_qty
        target = when(
            day % horizon_days == 0, get("targets", (day / horizon_days).cast("int"))
        )
        order_qty = greatest(target - stock - on_order_qty, lit(0))
        return struct(
            array_append(state["orders"], order_qty).alias("orders"),
            stock.alias("stock"),
            (on_order_qty + order_qty).alias("undelivered"),
            (state["demand"] + demand).alias("demand"),
            (state["lost"] + stock - balance).alias("lost"),
            (state["ordered"] + order_qty).alias("ordered"),
            (state["stockout_days"] + (balance < 0).cast("bigint")).alias(
                "stockout_days"
            ),
            (state["stock_days"] + stock).alias("stock_days"),
        )

    counters = (
        "undelivered",
        "demand",
        "lost",
        "ordered",
        "stockout_days",
        "stock_days",
    )
    initial_state = struct(
        array().cast("array<bigint>").alias("orders"),
        col("targets")[0].alias("stock"),
        *(lit(0).cast("bigint").alias(name) for name in counters),
    )
    return aggregate(sequence(lit(1), lit(num_days)), initial_state, simulate_day)
