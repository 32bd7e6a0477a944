"""A single global random forest whose trees sample from all training rows and all features.

Each value of a categorical feature is its own category, and a split can separate one or several of them. Because the
catalogue is unbounded, products are target encoded by their level: the mean training quantity, bucketed in steps of
about 10%. The levels stay in a table that is joined to the rows, so no product is dropped or held in memory.
"""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.history import HISTORY_FEATURES
from shelfcast.functions.values import map_lookup
from shelfcast.models.inputs import TARGET, ModelInputs, collect_category_values
from shelfcast.models.mllib_forest import to_mllib
from shelfcast.models.trees import train_trees
from shelfcast.operators.keys import fits_broadcast
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import SERIES_DAY_KEY
from shelfcast.session import (
    HUGE_METHOD_LIMIT_CONF,
    SHUFFLE_CLEANUP_CONF,
    run_concurrently,
    running_with,
    create_small_dataframe,
)
from shelfcast.settings import ForestSettings
from shelfcast.sources.folders import Location, materialize
from shelfcast.sources.tables import StoredTable

# Feature names are the prefix plus the column name. Categorical features also append an underscore and the value.
NUMERIC_PREFIX = "numeric__"
CATEGORICAL_PREFIX = "categorical__"

# When all values of a feature have the same level, this splits its importance among them by row count.
MIN_VARIANCE = 1e-12
TREES_FOLDER = "_trees"
DESCRIPTION_FILE = "_description.json"


@dataclass(frozen=True)
class TrainingMetadata:
    """Training set metadata that is stored with the forest.

    ``values`` lists the categories of each categorical feature except the product, and ``product_steps`` lists the
    product level buckets. Both are sorted by ascending level.
    """

    numeric: list[str]
    values: dict[str, list[str]]
    product_steps: list[int]
    row_count: int
    last_date: str
    least_qty: float
    mean_qty: float
    greatest_qty: float


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes rows as vectors of the numeric features, the category indices and the product's bucket index."""

    training: TrainingMetadata
    levels: DataFrame

    @cached_property
    def product_levels(self) -> DataFrame:
        """The ``level`` of each ``product_id``, with a broadcast hint if the catalogue is small enough."""
        products = self.levels.where("input = 'product_id'").selectExpr(
            "value AS product_id", "level"
        )
        return broadcast(products) if fits_broadcast(products) else products

    def examples(self, train_df: DataFrame) -> DataFrame:
        """Return each row's hash, target and feature slots. Rows are encoded before the join to reduce shuffle size."""
        *row_slots, product_slot = self.slots()
        row_hash = xxhash64(
            *(f"row.{name}" for name in (*SERIES_DAY_KEY, TARGET))
        ).alias("lot")
        encoded = train_df.select(struct("*").alias("row")).select(
            "row.product_id", row_hash, f"row.{TARGET}", *row_slots
        )
        return encoded.join(self.product_levels, "product_id", "left").select(
            *encoded.columns[1:], product_slot
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return only a ``row`` struct and its ``features``, which keeps the query plan of a week's forecast small."""
        return self.to_vectors(self.with_levels(df))

    def with_levels(self, df: DataFrame) -> DataFrame:
        packed = df.select(struct("*").alias("row"), "product_id")
        return packed.join(self.product_levels, "product_id", "left")

    def slots(self) -> list[Column]:
        """Return one column expression per feature vector slot, to be evaluated on the output of ``with_levels``."""
        metadata, row = self.training, col("row")
        features = [
            _demand_bucket(row[name]) if name in HISTORY_FEATURES else row[name]
            for name in metadata.numeric
        ]
        for name, values in metadata.values.items():
            category = map_lookup(
                row[name], {value: index for index, value in enumerate(values)}, "int"
            )
            features.append(coalesce(category, lit(len(values) // 2)))
        bucket_to_category = [
            bisect_left(metadata.product_steps, bucket)
            for bucket in range(metadata.product_steps[-1] + 1)
        ]
        bucket = _demand_bucket(coalesce("level", lit(metadata.mean_qty))).cast("int")
        features.append(
            coalesce(
                get(lit(np.array(bucket_to_category)), bucket),
                lit(bucket_to_category[-1]),
            )
        )
        return [
            feature.cast("double").alias(f"slot_{slot}")
            for slot, feature in enumerate(features)
        ]

    def to_vectors(self, df_with_levels: DataFrame) -> DataFrame:
        encoded = df_with_levels.select("row", *self.slots())
        assembler = VectorAssembler(inputCols=encoded.columns[1:], outputCol="features")
        return assembler.transform(encoded).select("row", "features")

    @property
    def category_counts(self) -> list[int]:
        return [
            *map(len, self.training.values.values()),
            len(self.training.product_steps),
        ]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. ``gains`` holds the total reduction in squared error from splits on each feature slot.

    A tree with an empty bootstrap sample always predicts 0 and is not counted in ``voting_trees``.
    """

    encoding: FeatureEncoder
    model: RandomForestRegressionModel
    voting_trees: int
    gains: list[float]

    @property
    def train_rows(self) -> int:
        return self.encoding.training.row_count

    @property
    def trained_through(self) -> date:
        return date.fromisoformat(self.encoding.training.last_date)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``. Unseen categories fall back to the median category, and unseen products to the mean level."""
        metadata = self.encoding.training
        mean = col("prediction") * (self.model.getNumTrees / self.voting_trees)
        clipped = least(
            greatest(mean, lit(metadata.least_qty)), lit(metadata.greatest_qty)
        )
        return self.model.transform(self.encoding.apply(df)).select(
            "row.*", clipped.alias("prediction")
        )

    def importances(self) -> DataFrame:
        """Return each ``feature`` and its ``importance``, which is its share of the total reduction in squared error.

        A categorical split can separate many values at once, so the feature's importance is allocated to its values in
        proportion to their contribution to the variance of its levels.
        """
        metadata = self.encoding.training
        levels = self.encoding.levels
        feature_names = [*metadata.numeric, *metadata.values, "product_id"]
        shares = {
            name: gain / (sum(self.gains) or 1)
            for name, gain in zip(feature_names, self.gains, strict=True)
        }
        weighted_variance = col("row_count") * (
            (col("level") - metadata.mean_qty) ** 2 + MIN_VARIANCE
        )
        scale_factors = {
            name: shares[name] / total
            for name, total in levels.groupBy("input")
            .agg(F.sum(weighted_variance))
            .collect()
        }
        categorical_df = levels.select(
            concat(lit(CATEGORICAL_PREFIX), "input", lit("_"), "value"),
            weighted_variance * map_lookup("input", scale_factors, "double"),
        )
        numeric_rows = [
            (NUMERIC_PREFIX + name, shares[name]) for name in metadata.numeric
        ]
        return create_small_dataframe(
            levels.sparkSession, numeric_rows, "feature string, importance double"
        ).union(categorical_df)

    def save(self, folder: Location) -> None:
        """Save the trees and their feature encoding, overwriting any existing forest in ``folder``."""
        metadata = asdict(self.encoding.training)
        description = {
            "training": metadata,
            "voting_trees": self.voting_trees,
            "gains": self.gains,
        }

        def write_attachments(target: Location) -> None:
            self.model.save((target / TREES_FOLDER).path)
            (target / DESCRIPTION_FILE).write_bytes(json.dumps(description).encode())

        StoredTable(folder).replace(self.encoding.levels, attach=write_attachments)

    @classmethod
    def load(cls, folder: Location) -> "Forest":
        """Load the forest saved in ``folder``. Raises an error if it is missing or was only partially written."""
        table = StoredTable(folder)
        levels = table.read()
        description = json.loads(table.attachment(DESCRIPTION_FILE).read_bytes())
        model = RandomForestRegressionModel.load(table.attachment(TREES_FOLDER).path)
        return cls(
            FeatureEncoder(TrainingMetadata(**description.pop("training")), levels),
            model,
            **description,
        )


def fit_forest(train_df: DataFrame, settings: ForestSettings) -> Forest:
    """Fit ``qty`` on all of ``train_df``. The result is independent of row order, file layout and cluster setup."""
    with running_with(
        train_df.sparkSession, HUGE_METHOD_LIMIT_CONF | SHUFFLE_CLEANUP_CONF
    ):
        return _fit(train_df, settings)


def _fit(train_df: DataFrame, settings: ForestSettings) -> Forest:
    encoder = _fit_encoder(train_df)
    metadata = encoder.training
    slots = encoder.slots()
    numeric_df = train_df.select(struct("*").alias("row")).select(
        *slots[: len(metadata.numeric)]
    )
    thresholds = _compute_split_thresholds(
        numeric_df, metadata.row_count, max(settings.max_bins, *encoder.category_counts)
    )
    trees = train_trees(
        encoder.examples(train_df),
        metadata.row_count,
        thresholds,
        encoder.category_counts,
        settings,
    )
    gains = [0.0] * len(slots)
    for node in (node for tree in trees for node in tree if node.slot >= 0):
        gains[node.slot] += node.gain
    model = to_mllib(train_df.sparkSession, trees, thresholds, len(slots), settings)
    return Forest(
        encoder, model, max(sum(tree[0].weight > 0 for tree in trees), 1), gains
    )


def top_feature_importances(forest: Forest, top_n: int = 30) -> DataFrame:
    """Return the ``top_n`` most important features, ranked from 1, with ties broken by name."""
    importances = forest.importances()
    top_features = (
        importances.orderBy(desc("importance"), "feature").limit(top_n).collect()
    )
    rows = [(rank, *entry) for rank, entry in enumerate(top_features, start=1)]
    return create_small_dataframe(
        importances.sparkSession,
        rows,
        "importance_rank int, feature string, importance double",
    )


def _demand_bucket(quantity: Column) -> Column:
    """Bucket a quantity on a log scale, because quantile binning would put all best sellers into one bin."""
    return rint(10 * log1p(quantity))


def _fit_encoder(train_df: DataFrame) -> FeatureEncoder:
    inputs = ModelInputs.of(train_df)
    qty = col(TARGET).cast("double")
    stats_df = train_df.agg(
        count("*"), F.max("date").cast("string"), F.min(qty), avg(qty), F.max(qty)
    )
    levels, stats = run_concurrently(
        train_df.sparkSession,
        [partial(materialize, inputs.value_levels(train_df)), stats_df.first],
    )
    if not stats[0]:
        raise InsufficientDataError("there are no feature rows to train on")
    [buckets] = (
        levels.where("input = 'product_id'")
        .agg(collect_set(_demand_bucket(col("level")).cast("int")))
        .first()
    )
    return FeatureEncoder(
        TrainingMetadata(
            inputs.numeric, collect_category_values(levels), sorted(buckets), *stats
        ),
        levels,
    )


def _compute_split_thresholds(
    numeric_df: DataFrame, row_count: int, max_bins: int
) -> list[list[float]]:
    """Compute each column's split thresholds: between all distinct values, or at quantiles if they exceed ``max_bins``."""
    grouped = numeric_df.select(
        posexplode(array(*numeric_df.columns)).alias("slot", "value")
    ).groupBy("slot", "value")
    cumulative = with_running_totals(
        grouped.count(), ["slot", "value"], {"rows": col("count")}
    )
    cardinalities = cumulative.groupBy("slot").agg(count("*").alias("size"))
    quantile = floor((col("rows") - col("count") / 2) / row_count * max_bins)
    bin_col = (
        when(col("size") <= max_bins, col("value")).otherwise(quantile).alias("bin")
    )
    bin_ranges = (
        cumulative.join(broadcast(cardinalities), "slot")
        .groupBy("slot", bin_col)
        .agg(F.min("value"), F.max("value"))
    )
    return [
        [
            lower["max(value)"] / 2 + upper["min(value)"] / 2
            for lower, upper in pairwise(slot_ranges)
        ]
        for _, slot_ranges in groupby(
            sorted(bin_ranges.collect()), lambda row: row.slot
        )
    ]
