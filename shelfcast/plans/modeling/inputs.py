"""Train/test split, model-agnostic feature preprocessing and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.drift import compute_feature_drift
from shelfcast.models.inputs import (
    NUMERIC_INPUTS,
    CATEGORICAL_INPUTS,
    Scaling,
    build_one_hot_index,
    with_one_hot_encoding,
)
from shelfcast.models.split import describe_split, split_by_time
from shelfcast.operators.features import FEATURE_COLUMNS
from shelfcast.plans.features.table import load_model_rows
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES_DAY_KEY
from shelfcast.settings import DEFAULTS, Settings


def time_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the feature table into ``train_rows`` and ``test_rows`` (the last 90 days), and summarize both sets."""
    workspace = Workspace(spark, input_dir, output_dir, settings)
    split = split_by_time(
        load_model_rows(workspace, FEATURE_COLUMNS), settings.holdout_days
    )
    workspace.store_all({"train_rows": split.train, "test_rows": split.test})
    return describe_split(split)


def standardize_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Standardize the numeric model inputs of all feature rows, using statistics from the training set only."""
    features = load_model_rows(
        Workspace(spark, input_dir, output_dir, settings),
        [*SERIES_DAY_KEY, *NUMERIC_INPUTS],
    )
    split = split_by_time(features, settings.holdout_days)
    scaled = split.rows.withColumns(Scaling.learn(split.train).standardized())
    return scaled.select(*SERIES_DAY_KEY, "is_test", *NUMERIC_INPUTS)


def one_hot_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """One-hot encode the categorical inputs of all feature rows, using categories from the training set only."""
    features = load_model_rows(
        Workspace(spark, input_dir, output_dir, settings), ["date", *CATEGORICAL_INPUTS]
    )
    split = split_by_time(features, settings.holdout_days)
    encoded = with_one_hot_encoding(split.rows, build_one_hot_index(split.train))
    return encoded.select(*SERIES_DAY_KEY, "is_test", "slot_count", "active_slots")


def input_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure the drift of each model input since the training period, to help decide when to retrain."""
    features = load_model_rows(Workspace(spark, input_dir, output_dir, settings))
    return compute_feature_drift(split_by_time(features, settings.holdout_days))
