"""Calendar attributes of the ``date`` column."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    expr,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

WEEKEND = "Weekend"
WEEKDAY = "Weekday"
SATURDAY = 5

CALENDAR_FEATURES = [
    "year",
    "month",
    "quarter",
    "week_of_year",
    "day_of_week",
    "day_of_month",
    "is_weekend",
]


def date_literal(day: date | None) -> Column:
    """Return a date literal. ``None`` (the max date of an empty table) becomes null, which matches no rows."""
    return lit(day and day.isoformat()).cast("date")


def trailing_window_start(end_date: date | None, num_days: int) -> Column:
    """Return the start of the window of ``num_days`` calendar days ending on ``end_date``, inclusive."""
    return date_sub(date_literal(end_date), num_days - 1)


def is_in_months(month_starts: Iterable[date]) -> Column:
    """Match dates in the months beginning on ``month_starts``, in a form that allows Parquet predicate pushdown."""
    ranges = [
        f"date BETWEEN DATE'{day.isoformat()}' AND last_day(DATE'{day.isoformat()}')"
        for day in month_starts
    ]
    return expr(" OR ".join(ranges) or "false")


def is_weekend() -> Column:
    """Return true for Saturday and Sunday."""
    return weekday("date") >= SATURDAY


def day_type() -> Column:
    """Return 'Weekend' for Saturday and Sunday, otherwise 'Weekday'."""
    return when(is_weekend(), WEEKEND).otherwise(WEEKDAY)


def week_start() -> Column:
    """Return the Monday on or before the date."""
    return trunc("date", "week")


def month_start() -> Column:
    """Return the first day of the date's month."""
    return trunc("date", "month")


def calendar_features() -> dict[str, Column]:
    """Return the calendar features. Weeks are ISO weeks, Monday is day 0, and the year is the calendar year."""
    return {
        "year": year("date"),
        "month": month("date"),
        "quarter": quarter("date"),
        "week_of_year": weekofyear("date"),
        "day_of_week": weekday("date"),
        "day_of_month": dayofmonth("date"),
        "is_weekend": is_weekend(),
    }
