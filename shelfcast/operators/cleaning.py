"""Validate, deduplicate and price raw sales into one row per series and day, with a reason for every rejected row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    xxhash64,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.money import (
    expected_revenue,
    has_revenue_mismatch,
    net_unit_price,
    revenue_diff,
)
from shelfcast.functions.promotions import has_promo
from shelfcast.functions.rules import rule_violation_conditions
from shelfcast.functions.values import (
    any_missing,
    any_of,
    first_matching_label,
    parse_date,
)
from shelfcast.operators.keys import get_max_row_per_key, bloom_filter_join, repeat_rows
from shelfcast.operators.masters import Masters
from shelfcast.schemas import (
    DATASET_COLUMNS,
    SALES,
    SALES_PRECEDENCE,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_MONTH_KEY,
)

REVENUE_MISMATCH = "revenue_mismatch"
SUPERSEDED = "superseded"
# Skew threshold: a series with more rows than this in one month has enough duplicates to overload a task.
CROWDED_MONTH_ROWS = 10_000
CROWDED_SERIES_ROWS = 50_000


def validate_sales(sales: DataFrame, masters: Masters) -> DataFrame:
    """Return every raw row with its parsed ``sales_date``, its ``revenue_diff`` and the first rejection ``reason``.

    ``reason`` is null for a valid row.
    """
    reason = first_matching_label(
        {
            "missing_value": any_missing(SALES.columns),
            "bad_date": isnull("sales_date"),
            "no_product": isnull("unit_price"),
            "no_store": isnull("demand_multiplier"),
            "no_promotion": isnull("discount_percent"),
            "negative_value": any_of(rule_violation_conditions(SALES).values()),
            REVENUE_MISMATCH: has_revenue_mismatch(),
        }
    )
    return (
        masters.attach_to(sales.withColumn("sales_date", parse_date("date")))
        .withColumn("revenue_diff", revenue_diff())
        .select(*sales.columns, "sales_date", "revenue_diff", reason.alias("reason"))
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the ``validate_sales`` rows that pass every rule, with ``date`` parsed. Duplicate keys may remain."""
    valid_df = validated_df.where(isnull("reason")).withColumn(
        "date", col("sales_date")
    )
    return valid_df.drop("sales_date", "revenue_diff", "reason")


def get_valid_sales(sales: DataFrame, masters: Masters) -> DataFrame:
    """Validate raw sales and return the valid rows."""
    return filter_valid_rows(validate_sales(sales, masters))


def get_invalid_sales(sales: DataFrame, masters: Masters) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the rejection ``reason``."""
    return (
        validate_sales(sales, masters)
        .where(isnotnull("reason"))
        .select(*sales.columns, "reason")
    )


def deduplicate_sales(valid_df: DataFrame) -> DataFrame:
    """Return the most recently received row for each series and day."""
    return get_max_row_per_key(
        valid_df, SERIES_DAY_KEY, _get_precedence_columns(valid_df)
    )


def deduplicate_with_counts(valid_df: DataFrame) -> DataFrame:
    """Like ``deduplicate_sales``, with the row count per key in ``contenders``. Both are pre-aggregated map-side."""
    grouped = valid_df.groupBy(xxhash64(*SERIES_DAY_KEY), *SERIES_DAY_KEY)
    latest_df = grouped.agg(
        F.max(struct(*_get_precedence_columns(valid_df))).alias("winner"),
        count("*").alias("contenders"),
    )
    return latest_df.select(*SERIES_DAY_KEY, "winner.*", "contenders")


def find_skewed_months(valid_df: DataFrame) -> DataFrame:
    """Return the ``_month`` and series keys that have too many rows for a single task."""
    counts_df = (
        valid_df.withColumn("_month", month_start()).groupBy(*SERIES_MONTH_KEY).count()
    )
    return counts_df.where(col("count") > CROWDED_MONTH_ROWS).drop("count")


def deduplicate_by_month(valid_df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Like ``deduplicate_with_counts``, with ``_month`` added, range-partitioned and sorted by month, series and date.

    One shuffle both co-locates duplicates and orders the rows. Keys from ``find_skewed_months`` are deduplicated first.
    """
    df = valid_df.withColumns(
        {"_month": month_start(), "contenders": lit(1).cast("bigint")}
    )
    if not skewed_keys_df.isEmpty():
        deduplicated_skewed_df = deduplicate_with_counts(
            df.join(skewed_keys_df, SERIES_MONTH_KEY, "left_semi").drop(
                "_month", "contenders"
            )
        )
        df = df.join(skewed_keys_df, SERIES_MONTH_KEY, "left_anti").unionByName(
            deduplicated_skewed_df.withColumn("_month", month_start())
        )
    grouped = df.repartitionByRange(*SERIES_MONTH_KEY, "date").groupBy(
        *SERIES_MONTH_KEY, "date"
    )
    latest_df = grouped.agg(
        F.max(struct(*_get_precedence_columns(valid_df))).alias("winner"),
        F.sum("contenders").alias("contenders"),
    )
    return latest_df.select("_month", *SERIES_DAY_KEY, "winner.*", "contenders")


def find_skewed_series(sales: DataFrame) -> DataFrame:
    """Return the ``series_hash`` of each series that has too many rows, valid or not, for a single task."""
    counts_df = sales.groupBy(xxhash64(*SERIES_KEY).alias("series_hash")).count()
    return counts_df.where(col("count") > CROWDED_SERIES_ROWS).drop("count")


def deduplicate_by_series(valid_df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Like ``deduplicate_sales``, but partitioned by series and sorted by date for downstream window functions.

    Deduplication and those windows share one shuffle and sort. Keys from ``find_skewed_series`` are deduplicated first.
    """
    if not skewed_keys_df.isEmpty():
        is_skewed = xxhash64(*SERIES_KEY) == col("series_hash")
        deduplicated_skewed_df = deduplicate_sales(
            valid_df.join(skewed_keys_df, is_skewed, "left_semi")
        )
        valid_df = valid_df.join(skewed_keys_df, is_skewed, "left_anti").unionByName(
            deduplicated_skewed_df
        )
    precedence_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "date", *map(desc, _get_precedence_columns(valid_df))
    )
    is_latest = ~lag("date").over(precedence_window).eqNullSafe(col("date"))
    return valid_df.withColumn("winner", is_latest).where("winner").drop("winner")


def _get_precedence_columns(valid_df: DataFrame) -> list[str]:
    """Return the columns that rank duplicates. Extra columns only break ties, to keep the result deterministic."""
    return [
        *SALES_PRECEDENCE,
        *(name for name in valid_df.columns if name not in SALES.columns),
    ]


def describe_sales(sales: DataFrame, masters: Masters) -> DataFrame:
    """Enrich valid sales with master data and prices. ``received_at`` and extra columns follow the dataset columns."""
    pricing_columns = {
        "has_promo": has_promo(),
        "net_unit_price": net_unit_price(),
        "expected_revenue": expected_revenue(),
        "revenue_diff": revenue_diff(),
    }
    enriched_df = masters.attach_to(sales).withColumns(pricing_columns)
    return enriched_df.select(
        *DATASET_COLUMNS,
        *(name for name in enriched_df.columns if name not in DATASET_COLUMNS),
    )


def clean_sales(
    sales: DataFrame, masters: Masters, order: Sequence[str] = ()
) -> DataFrame:
    """Build the retail dataset. Enrichment follows deduplication, so that shuffle carries only the feed's columns.

    A caller that will sort the result can pass its SQL expressions as ``order`` to sort before the joins widen the rows.
    Spark then skips the caller's sort, unless a master table was too large to broadcast.
    """
    deduplicated_df = deduplicate_sales(get_valid_sales(sales, masters))
    if order:
        deduplicated_df = deduplicated_df.repartitionByRange(
            *map(expr, order)
        ).sortWithinPartitions(*map(expr, order))
    return describe_sales(deduplicated_df, masters)


def left_out_sales(
    validated_df: DataFrame, latest_duplicates_df: DataFrame
) -> DataFrame:
    """Return every raw row excluded from the dataset, including duplicates, with the ``reason``.

    ``latest_duplicates_df`` holds the ``deduplicate_with_counts`` rows whose key had duplicates; only rows with those
    keys are shuffled. For each distinct row, every occurrence counts +1 and the retained one -1. Unlike ranking within
    a key, this avoids the skew of sending all duplicates for one day to a single task.
    """
    duplicates_df = bloom_filter_join(
        filter_valid_rows(validated_df),
        latest_duplicates_df,
        SERIES_DAY_KEY,
        "left_semi",
    )
    retained_df = latest_duplicates_df.select(*SALES.columns, lit(-1).alias("copies"))
    signed_counts_df = duplicates_df.select(
        *SALES.columns, lit(1).alias("copies")
    ).union(retained_df)
    dropped_df = repeat_rows(
        signed_counts_df.groupBy(*SALES.columns).agg(F.sum("copies").alias("copies")),
        "copies",
    )
    superseded_df = dropped_df.withColumns(
        {"date": col("date").cast("string"), "reason": lit(SUPERSEDED)}
    )
    return (
        validated_df.where(isnotnull("reason"))
        .select(*SALES.columns, "reason")
        .unionByName(superseded_df)
    )
