"""Data quality reports. Violations are counted and only fail the job in strict mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import input_checks
from shelfcast.operators.findings import find_offending_values
from shelfcast.operators.input_checks import RawTables
from shelfcast.operators.keys import union_all
from shelfcast.operators.table_checks import (
    run_dataset_checks,
    run_feature_checks,
    profile_table,
)
from shelfcast.plans.features.table import load_features
from shelfcast.plans.preparation.dataset import load_dataset
from shelfcast.plans.quality.gates import enforce_input_gate, run_input_gate
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import (
    DATASET_COLUMNS,
    PROMOTIONS,
    RAW_TABLES,
    SALES,
    SERIES_DAY_KEY,
    InputTable,
)
from shelfcast.session import HUGE_METHOD_LIMIT_CONF, SHUFFLE_CLEANUP_CONF, running_with
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import materialize
from shelfcast.sources.inputs import Inputs


def validation_gate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all input checks in order and flag the one that would fail a strict build.

    With ``settings.strict`` the job raises instead, reporting that check and sample offending values.
    """
    workspace = Workspace(spark, input_dir)
    if settings.strict:
        enforce_input_gate(workspace)
    return run_input_gate(workspace)


def validation_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the offending table, column and value for each failed input check, so it can be fixed upstream."""
    return find_offending_values(_read_raw_tables(spark, input_dir))


def check_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the sales and promotion dates that cannot be read."""
    return input_checks.count_invalid_dates(
        _read_raw_tables(spark, input_dir, (SALES, PROMOTIONS))
    )


def check_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate primary keys in the sales feed and in each master table."""
    return input_checks.count_duplicate_keys(_read_raw_tables(spark, input_dir))


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the product, store and promotion IDs in sales that have no matching master row."""
    return input_checks.find_unmatched_ids(_read_raw_tables(spark, input_dir))


def check_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values in every required column of the four raw tables."""
    return input_checks.missing_values(_read_raw_tables(spark, input_dir))


def check_business_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the raw rows that violate each business rule."""
    return input_checks.count_rule_violations(_read_raw_tables(spark, input_dir))


def check_join_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether joining raw sales to the raw master tables would fan out or leave rows unmatched."""
    return input_checks.compute_join_cardinality(_read_raw_tables(spark, input_dir))


def revenue_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile reported revenue against quantity, price and discount, and sum the differences per store."""
    workspace = Workspace(spark, input_dir)
    return input_checks.compute_revenue_differences(
        workspace.inputs.read(SALES), workspace.masters
    )


def quality_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values and duplicate keys in the sales data before and after cleaning."""
    workspace = Workspace(spark, input_dir, output_dir)
    stages = {
        "raw": workspace.inputs.read(SALES).select(*SALES.required),
        "clean": load_dataset(workspace).select(*DATASET_COLUMNS),
    }
    return union_all(
        profile_table(df, SERIES_DAY_KEY).select(lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def check_retail_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the dataset's columns, missing values, duplicate keys and revenue, e.g. after a merge."""
    return run_dataset_checks(load_dataset(Workspace(spark, input_dir, output_dir)))


def check_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the feature table's columns, missing values and duplicate keys, e.g. after a refresh."""
    with running_with(spark, HUGE_METHOD_LIMIT_CONF | SHUFFLE_CLEANUP_CONF):
        return materialize(
            run_feature_checks(load_features(Workspace(spark, input_dir, output_dir)))
        )


def _read_raw_tables(
    spark: SparkSession, input_dir: str, tables: Sequence[InputTable] = RAW_TABLES
) -> RawTables:
    inputs = Inputs(spark, input_dir)
    return {table: inputs.read(table) for table in tables}
