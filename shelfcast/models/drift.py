"""Feature drift between the training and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    ln,
    when,
)

from shelfcast.functions.aggregates import sum_or_zero, sum_columns
from shelfcast.models.inputs import NUMERIC_INPUTS, CATEGORICAL_INPUTS
from shelfcast.models.split import TimeSplit
from shelfcast.operators.ranking import with_running_totals
from shelfcast.sources.folders import materialize

NUM_BINS = 10
DECIMALS = 6
MIN_BIN_SHARE = 0.0001


def compute_feature_drift(split: TimeSplit) -> DataFrame:
    """Compute each feature's population ``stability_index`` (PSI) and its number of ``unseen_rows``.

    Unseen rows are test rows outside the training range or categories. Each categorical value is its own bin, and
    numeric features are binned at their exact training deciles. Rows are pre-aggregated by value, so no single task
    has to process all the rows of a feature.
    """
    train_count, test_count = split.rows.agg(
        count_if(~col("is_test")), count_if("is_test")
    ).first()
    numeric_df = split.rows.select(
        "is_test", *(col(name).cast("double") for name in NUMERIC_INPUTS)
    )
    counts = _count_by_value(numeric_df, NUMERIC_INPUTS)
    rounded = counts.groupBy("input_name", F.round("value", DECIMALS).alias("value"))
    numeric_bins = _assign_decile_bins(
        materialize(rounded.agg(*sum_columns("train", "test"))), train_count
    )
    categorical_bins = _count_by_value(split.rows, CATEGORICAL_INPUTS).selectExpr(
        "input_name",
        "'categorical' AS input_kind",
        "train",
        "test",
        "IF(train = 0, test, 0) AS unseen",
    )
    train_share = greatest(col("train") / train_count, lit(MIN_BIN_SHARE))
    test_share = greatest(col("test") / test_count, lit(MIN_BIN_SHARE))
    return (
        numeric_bins.select(categorical_bins.columns)
        .union(categorical_bins)
        .groupBy("input_name", "input_kind")
        .agg(
            F.sum((test_share - train_share) * ln(test_share / train_share)).alias(
                "stability_index"
            ),
            F.sum("unseen").alias("unseen_rows"),
        )
    )


def _count_by_value(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    grouped = df.unpivot("is_test", feature_cols, "input_name", "value").groupBy(
        "input_name", "value"
    )
    return grouped.agg(
        count_if(~col("is_test")).alias("train"), count_if("is_test").alias("test")
    )


def _assign_decile_bins(counts: DataFrame, train_count: int) -> DataFrame:
    """Aggregate value counts into deciles, assigning each value by the number of training rows strictly below it."""
    cumulative = with_running_totals(
        counts, ["input_name", "value"], {"so_far": col("train")}
    )
    feature_index = array_position(lit(sorted(NUMERIC_INPUTS)), col("input_name")) - 1
    rows_below = col("so_far") - col("train") - feature_index * train_count
    out_of_range = (col("train") == 0) & rows_below.isin(0, train_count)
    decile = least(floor(rows_below * NUM_BINS / train_count), lit(NUM_BINS - 1))
    return cumulative.groupBy(
        "input_name", lit("numeric").alias("input_kind"), decile
    ).agg(
        *sum_columns("train", "test"),
        sum_or_zero(when(out_of_range, col("test"))).alias("unseen")
    )
