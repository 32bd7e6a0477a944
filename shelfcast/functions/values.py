"""Missing-value checks and strict parsing of strings into dates and numbers."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    get,
    lit,
    try_element_at,
    when,
)

# Accepted formats by SQL type. A plain cast would also accept '2024-1-5', ' 7' or '1e3'.
STRICT_FORMATS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
}


def parse_strict(col_name: str, dtype: str) -> Column:
    """Parse a string column as the SQL type ``dtype``, returning null for empty or malformed values."""
    if dtype == "string":
        return expr(f"nullif(`{col_name}`, '')")
    return expr(
        f"CASE WHEN `{col_name}` RLIKE r'{STRICT_FORMATS[dtype]}' THEN try_cast(`{col_name}` AS {dtype}) END"
    )


def parse_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in exactly yyyy-MM-dd format."""
    return parse_strict(col_name, "date")


def _is_missing_sql(col_name: str, dtype: str) -> str:
    if dtype == "string":
        return f"(`{col_name}` IS NULL OR `{col_name}` = '')"
    if dtype in ("double", "float"):
        return f"(`{col_name}` IS NULL OR isnan(`{col_name}`))"
    return f"(`{col_name}` IS NULL)"


def any_missing(column_types: Mapping[str, str]) -> Column:
    """Return true if any column in ``column_types`` (name to SQL type) is null, NaN or an empty string."""
    return expr(
        " OR ".join(
            _is_missing_sql(col_name, dtype) for col_name, dtype in column_types.items()
        )
    )


def count_missing(column_types: Mapping[str, str]) -> Column:
    """Count, per row, the columns in ``column_types`` that are null, NaN or an empty string."""
    return expr(
        " + ".join(
            f"int({_is_missing_sql(col_name, dtype)})"
            for col_name, dtype in column_types.items()
        )
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in cases.items()), lit(otherwise)
    )


def map_lookup(
    key_col: Column | str, mapping: Mapping[str, float], dtype: str
) -> Column:
    """Look up ``key_col`` in a small ``mapping``, returning the value as the SQL type ``dtype``, or null if absent.

    Spark map lookups are linear scans, so the entries are hashed by CRC32 into buckets of about one entry each.
    """
    buckets = [{} for _ in range(len(mapping) + 1)]
    for key, value in mapping.items():
        buckets[crc32(key.encode()) % len(buckets)][key] = value
    idx = (F.crc32(key_col) % len(buckets)).cast("int")
    return try_element_at(
        get(from_json(lit(json.dumps(buckets)), f"array<map<string, {dtype}>>"), idx),
        key_col,
    )
