"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, max_by, struct


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [expr(f"sum({col_name}) AS {col_name}") for col_name in col_names]


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def exact_sum(col_name: str) -> Column:
    """Sum a two-decimal column as whole cents in decimal arithmetic, so magnitude and row order cause no rounding.

    Values too large to convert to cents, such as infinity, are summed unconverted.
    """
    cents_sql = f"try_cast(rint({col_name} * 100) AS bigint)"
    decimal_sum_sql = f"double(sum(CAST({cents_sql} AS decimal(19, 0))) * 0.01)"
    return expr(
        f"zeroifnull({decimal_sum_sql}) + sum(IF({cents_sql} IS NULL, {col_name}, 0D))"
    )


def latest_row_struct(*col_names: str) -> Column:
    """Return the given columns from each group's latest row by ``date``, as a struct named ``latest``."""
    return max_by(struct(*col_names), "date").alias("latest")
