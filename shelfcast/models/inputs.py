"""Feature selection, scaling and encoding for the models. All statistics are fitted on the training data only."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from shelfcast.errors import ConfigurationError
from shelfcast.operators.features import FEATURE_COLUMNS, INTERACTION_FEATURES
from shelfcast.operators.ranking import with_running_totals
from shelfcast.session import HUGE_METHOD_LIMIT_CONF, running_with
from shelfcast.sources.folders import materialize

TARGET = "qty"
# Not used as features: the target and columns that leak it, raw dates, free-text names, and planners' estimates.
EXCLUDED_COLUMNS = [
    *(TARGET, "revenue", "expected_revenue", "revenue_diff"),
    *("date", "promo_start_date", "promo_end_date"),
    *("product_name", "store_name", "promotion_name"),
    *("base_demand", "demand_multiplier", "demand_boost"),
]
CATEGORICAL_INPUTS = [
    "store_id",
    "product_id",
    "promotion_id",
    "category",
    "store_type",
    *INTERACTION_FEATURES,
]
NUMERIC_INPUTS = [
    name
    for name in FEATURE_COLUMNS
    if name not in EXCLUDED_COLUMNS + CATEGORICAL_INPUTS
]
MODEL_COLUMNS = ["date", TARGET, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS]
# The models hold stores, promotions and categories in memory. This limit checks that their cardinality stays low.
MAX_ONE_HOT_FEATURES = 10_000
# Each input needs seven aggregation buffer fields, and by default Spark disables whole-stage codegen above 100.
WIDE_AGGREGATE_CONF = {"spark.sql.codegen.maxFields": "400"}


@dataclass(frozen=True)
class ModelInputs:
    """The numeric and categorical feature columns of a DataFrame."""

    numeric: list[str]
    text: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> "ModelInputs":
        """Classify the non-excluded columns: strings are categorical, and numbers and booleans are numeric."""
        dtypes = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in EXCLUDED_COLUMNS
        }
        numeric = [
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, NumericType | BooleanType)
        ]
        return cls(
            numeric,
            [name for name, dtype in dtypes.items() if isinstance(dtype, StringType)],
        )

    def value_levels(self, train_df: DataFrame) -> DataFrame:
        """Return the ``row_count`` and target mean (``level``) for each ``value`` of each categorical ``input``."""
        grouped = train_df.unpivot(TARGET, self.text, "input", "value").groupBy(
            "input", "value"
        )
        return grouped.agg(count("*").alias("row_count"), avg(TARGET).alias("level"))


def collect_category_values(levels_df: DataFrame) -> dict[str, list[str]]:
    """Collect the values of each categorical input except ``product_id``, by target mean. Raise if there are too many."""
    categories_df = levels_df.where("input <> 'product_id'")
    collected = (
        categories_df.select("input", "level", "value")
        .limit(MAX_ONE_HOT_FEATURES + 1)
        .collect()
    )
    if len(collected) > MAX_ONE_HOT_FEATURES:
        largest_input, cardinality = (
            categories_df.groupBy("input").count().orderBy(desc("count")).first()
        )
        raise ConfigurationError(
            f"the text inputs have over {MAX_ONE_HOT_FEATURES} values; {largest_input} alone has {cardinality}"
        )
    return {
        name: [row.value for row in rows]
        for name, rows in groupby(sorted(collected), lambda row: row.input)
    }


@dataclass(frozen=True)
class Scaling:
    """Standardization parameters: the center and scale of each numeric input."""

    centers: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def learn(cls, train_df: DataFrame) -> "Scaling":
        """Fit the mean and population standard deviation. A constant input is centered on its value with scale 1."""
        names = ModelInputs.of(train_df).numeric
        stats_template = "array(avg({0}), stddev_pop({0}), min({0}), max({0}))"
        with running_with(
            train_df.sparkSession, HUGE_METHOD_LIMIT_CONF | WIDE_AGGREGATE_CONF
        ):
            [summary] = train_df.selectExpr(
                *(stats_template.format(f"double(`{name}`)") for name in names)
            ).collect()
        centers, scales = {}, {}
        for name, (mean, stddev, min_value, max_value) in zip(names, summary):
            centers[name], scales[name] = (
                (min_value, 1.0) if min_value == max_value else (mean, stddev)
            )
        return cls(centers, scales)

    def standardized(self) -> dict[str, Column]:
        """Return ``(value - center) / scale`` for each numeric input, cast to double with true as 1."""
        return {
            name: expr(
                f"(double(`{name}`) - double('{self.centers[name]}')) / double('{self.scales[name]}')"
            )
            for name in self.centers
        }


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``value`` of each categorical ``input``, in a single pass."""
    unpivoted_df = df.unpivot([], list(columns), "input", "value")
    return unpivoted_df.groupBy("input", "value").agg(count("*").alias("row_count"))


def build_one_hot_index(train_df: DataFrame) -> DataFrame:
    """Assign each training value a zero-based ``slot``, ordered by input and then value, and add the ``slot_count``.

    The index is a DataFrame rather than an in-memory list because it grows with the product catalog.
    """
    input_position = array_position(lit(CATEGORICAL_INPUTS), col("input"))
    values_df = value_counts(train_df, CATEGORICAL_INPUTS).withColumn(
        "input_no", input_position
    )
    indexed_df = with_running_totals(
        values_df, ["input_no", "value"], {"place": lit(1)}
    )
    return materialize(
        indexed_df.selectExpr(
            "input",
            "value",
            "int(place - 1) AS slot",
            "int(place_overall) AS slot_count",
        )
    )


def with_one_hot_encoding(df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add the sparse one-hot encoding: ``slot_count`` and the ascending ``active_slots``. Unseen values are ignored."""
    encoded_df = df
    for name in CATEGORICAL_INPUTS:
        lookup_df = index_df.where(col("input") == name).selectExpr(
            f"value AS {name}", f"slot AS {name}_slot"
        )
        encoded_df = encoded_df.join(lookup_df, name, "left")
    return encoded_df.select(
        *df.columns,
        lit(index_df.first().slot_count).alias("slot_count"),
        array_compact(array(*(f"{name}_slot" for name in CATEGORICAL_INPUTS))).alias(
            "active_slots"
        ),
    )
