"""Data quality checks for job output tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from shelfcast.errors import DataQualityError
from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.functions.dates import month_start
from shelfcast.functions.money import has_revenue_mismatch
from shelfcast.functions.values import any_missing, count_missing
from shelfcast.operators.features import FEATURE_COLUMNS, get_extra_columns
from shelfcast.schemas import DATASET_COLUMNS, SERIES_KEY, SERIES_DAY_KEY


def profile_table(
    df: DataFrame, key: Sequence[str], conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row of counts: rows, missing cells, incomplete rows, rows matching each condition and duplicates.

    Runs in a single pass and shuffles only keys and counters. If the key includes a date-typed ``date`` column,
    the days of each month are packed into a bitmask to reduce the shuffle size.
    """
    counters = {
        "row_count": F.count("*"),
        "missing_cells": F.sum("_missing"),
        "incomplete_rows": count_if(col("_missing") > 0),
        **{name: count_if(condition) for name, condition in (conditions or {}).items()},
    }
    has_date_key = "date" in key and dict(df.dtypes)["date"] == "date"
    day_expr = "coalesce(dayofmonth(date), 0)" if has_date_key else "0"
    partial_counts = (
        df.withColumn("_missing", count_missing(dict(df.dtypes)))
        .groupBy(
            *(
                month_start() if has_date_key and name == "date" else name
                for name in key
            )
        )
        .agg(
            expr(f"bit_count(bit_or(shiftleft(1L, {day_expr}))) AS _keys"),
            *(counter.alias(name) for name, counter in counters.items()),
        )
    )
    return partial_counts.agg(
        *(sum_or_zero(name).alias(name) for name in counters),
        sum_or_zero(expr("row_count - _keys")).alias("duplicate_rows"),
    )


def _run_checks(
    df: DataFrame,
    required_columns: Sequence[str],
    key: Sequence[str],
    **conditions: Column,
) -> DataFrame:
    missing_columns = set(required_columns) - set(df.columns)
    padded = df.withColumns({name: lit(None) for name in missing_columns}).select(
        *required_columns
    )
    profile = profile_table(padded, key, conditions).withColumn(
        "absent_columns", lit(len(missing_columns))
    )
    check_names = ["absent_columns", "missing_cells", "duplicate_rows", *conditions]
    return profile.unpivot("row_count", check_names, "check_name", "violations").select(
        "check_name", "row_count", "violations"
    )


def run_dataset_checks(dataset: DataFrame) -> DataFrame:
    """Check a retail dataset for missing columns or values, duplicate keys and revenue mismatches.

    Returns one row per check.
    """
    return _run_checks(
        dataset,
        DATASET_COLUMNS,
        SERIES_DAY_KEY,
        unreconciled_rows=has_revenue_mismatch(),
    )


def run_feature_checks(features: DataFrame) -> DataFrame:
    """Check a feature table for missing columns or values and duplicate keys. Returns one row per check."""
    return _run_checks(features, FEATURE_COLUMNS, SERIES_DAY_KEY)


def run_snapshot_checks(snapshot: DataFrame) -> DataFrame:
    """Check that an inventory snapshot has exactly one quantity per series. Returns one row per check."""
    return _run_checks(snapshot, [*SERIES_KEY, "current_inventory_qty"], SERIES_KEY)


def require_no_violations(check_results: DataFrame, subject: str) -> None:
    """Raise ``DataQualityError`` for the first check in ``check_results`` that has violations."""
    for check in check_results.collect():
        if check.violations:
            raise DataQualityError(subject, check.check_name, check.violations)


def require_complete_extra_columns(dataset: DataFrame) -> None:
    """Raise ``DataQualityError`` listing any extra (pass-through) input columns that have missing values."""
    dtypes = dict(dataset.dtypes)
    count_exprs = [
        count_if(any_missing({name: dtypes[name]})).alias(name)
        for name in get_extra_columns(dataset)
    ]
    missing_counts = dataset.agg(*count_exprs).first().asDict() if count_exprs else {}
    if messages := [
        f"{name} is missing in {count} row(s)"
        for name, count in missing_counts.items()
        if count
    ]:
        raise DataQualityError(
            "the dataset", "extra_columns", sum(missing_counts.values()), messages
        )
