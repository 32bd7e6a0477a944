"""Global ranks and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from shelfcast.sources.folders import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total and a grand total, ``<name>_overall``, for each entry of ``amounts``.

    A constant amount of 1 yields a rank. ``order_by`` must not have ties. Rows are range-partitioned and summed in
    parallel, then each partition is offset by the totals of the preceding ones. The partitioned data is materialized
    because range boundaries are sampled and both steps must see the same boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {**amounts, "_range": spark_partition_id()}
        )
    )
    partition_totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offset_window = Window.orderBy("_range")
    overall_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "_range",
        struct(
            *(
                (F.sum(name).over(offset_window) - col(name)).alias(name)
                for name in amounts
            )
        ).alias("_before"),
        *(
            F.sum(name).over(overall_window).alias(f"{name}_overall")
            for name in amounts
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The offsets are safe to broadcast: there is only one row per partition.
    return (
        partitioned_df.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: F.sum(name).over(running_window) + col("_before")[name]
                for name in amounts
            }
        )
        .drop("_range", "_before")
    )
