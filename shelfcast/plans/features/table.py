"""The feature table job, and loaders that other jobs use to read the table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.inputs import MODEL_COLUMNS
from shelfcast.operators.cleaning import describe_sales
from shelfcast.operators.features import get_extra_columns, compute_features
from shelfcast.operators.table_checks import run_feature_checks, require_no_violations
from shelfcast.plans.preparation.dataset import DATASET_STAGE, load_feed_by_series
from shelfcast.plans.workspace import Stage, Workspace
from shelfcast.schemas import SALES, SERIES_DAY_KEY
from shelfcast.session import HUGE_METHOD_LIMIT_CONF, SHUFFLE_CLEANUP_CONF, running_with
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import ZSTD_WRITE_OPTIONS, materialize
from shelfcast.sources.tables import StoredTable


def feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the feature table: calendar, promotion, lag, rolling and interaction features per series and day.

    Reads the stored dataset, building it first if missing, and overwrites ``feature_table``. The first 30 rows of
    each series are only used as lookback history.
    """
    return FEATURES_STAGE.rebuild(Workspace(spark, input_dir, output_dir, settings))


def _write_features(workspace: Workspace, table: StoredTable) -> DataFrame:
    def validate(features: DataFrame) -> None:
        require_no_violations(run_feature_checks(features), "the feature table")

    dataset = DATASET_STAGE.load(workspace)
    # A dataset from an earlier run may have names and prices that differ from the current master data.
    # Those must be preserved, so only rejoin the master data if the dataset was built in this run.
    has_same_masters = DATASET_STAGE.name in workspace.built
    with running_with(workspace.spark, SHUFFLE_CLEANUP_CONF):
        return table.replace(
            (
                _build_features_with_late_join(workspace, dataset)
                if has_same_masters
                else compute_features(dataset)
            ),
            validate,
        )


def _build_features_with_late_join(workspace: Workspace, sales: DataFrame) -> DataFrame:
    """Compute features from deduplicated ``sales``, joining the master columns only after the shuffle and sort."""
    projected_sales = sales.select(
        *SALES.required, *get_extra_columns(workspace.read(SALES))
    )
    return compute_features(
        projected_sales, partial(describe_sales, masters=workspace.masters)
    )


FEATURES_STAGE = Stage("feature_table", _write_features, SERIES_DAY_KEY)


def load_features(workspace: Workspace) -> DataFrame:
    """Load the stored feature table, or build it lazily if the workspace does not persist stages."""
    if workspace.stores_stages:
        return FEATURES_STAGE.load(workspace)
    return _build_features_with_late_join(workspace, load_feed_by_series(workspace))


def load_model_rows(
    workspace: Workspace, columns: list[str] = MODEL_COLUMNS
) -> DataFrame:
    """Load ``columns`` of the feature table, materialized for jobs that scan them multiple times."""
    features = load_features(workspace).select(*columns)
    with running_with(workspace.spark, HUGE_METHOD_LIMIT_CONF | SHUFFLE_CLEANUP_CONF):
        return (
            features
            if workspace.stores_stages
            else materialize(features, **ZSTD_WRITE_OPTIONS)
        )


def load_holdout_rows(workspace: Workspace) -> DataFrame:
    """Load the model columns and any extra columns. Forecasts omit the extras, as their future values are unknown."""
    extra_columns = (
        get_extra_columns(FEATURES_STAGE.load(workspace))
        if workspace.settings.keep_extra_columns
        else []
    )
    return load_model_rows(workspace, [*MODEL_COLUMNS, *extra_columns])
