"""Column expressions for currency rounding, percentages, prices and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, try_divide

# Reported revenue may differ from quantity times net price by one cent.
REVENUE_TOLERANCE = 0.01


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` to two decimals by scaling by 100, rounding half to even, and scaling back.

    Spark's own rounding functions use the decimal representation instead and differ for values such as 1.015.
    """
    return rint(amount * 100) / 100


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is null or 0."""
    return (try_divide(value, base) - 1) * 100


def percent_share(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def apply_discount(amount: Column, discount_percent: Column) -> Column:
    """Return the discounted ``amount``, rounded to cents."""
    return round_to_cents(amount * (1 - discount_percent / 100))


def net_unit_price() -> Column:
    """Return the unit price after the row's discount."""
    return apply_discount(col("unit_price"), col("discount_percent"))


def expected_revenue() -> Column:
    """Return the row's expected revenue, computed from the list price rather than the rounded net price."""
    return apply_discount(expr("qty * unit_price"), col("discount_percent"))


def revenue_diff() -> Column:
    """Return reported revenue minus expected revenue."""
    return round_to_cents(col("revenue") - expected_revenue())


def has_revenue_mismatch() -> Column:
    """Return true if the absolute ``revenue_diff`` exceeds the tolerance. NaN always counts as a mismatch."""
    return F.abs("revenue_diff") > REVENUE_TOLERANCE
