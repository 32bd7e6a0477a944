"""Data quality checks for the raw tables. Each check returns a report instead of raising on violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from shelfcast.functions.aggregates import exact_sum, sum_or_zero
from shelfcast.functions.money import REVENUE_TOLERANCE, has_revenue_mismatch
from shelfcast.functions.rules import rule_violation_conditions
from shelfcast.functions.values import any_missing, any_of, parse_date
from shelfcast.operators.cleaning import REVENUE_MISMATCH, validate_sales
from shelfcast.operators.keys import union_all
from shelfcast.operators.masters import Masters
from shelfcast.schemas import MASTER_TABLES, PROMOTIONS, RAW_TABLES, SALES, InputTable

RawTables = Mapping[InputTable, DataFrame]

FOREIGN_KEYS = {table.key[0]: table for table in MASTER_TABLES}
# Quality gate checks that a strict build must pass, in order.
GATE_CHECKS = [
    "required_columns",
    "dates",
    "primary_keys",
    "foreign_keys",
    "missing_values",
    "business_rules",
    "join_cardinality",
    "revenue",
]


def _compute_metrics(
    df: DataFrame,
    table: InputTable,
    label_col: str,
    metrics: Mapping[str, list[Column]],
) -> DataFrame:
    """Compute all ``metrics`` in one pass over ``df``, returning one row per entry with its name in ``label_col``."""
    entries = array(
        *(
            struct(lit(name).alias(label_col), *agg_exprs)
            for name, agg_exprs in metrics.items()
        )
    )
    return df.agg(entries.alias("entries")).select(
        lit(table.label).alias("table_name"), inline("entries")
    )


def count_invalid_dates(raw_tables: RawTables) -> DataFrame:
    """Count the unparseable values in each date column and report the range of the valid dates."""

    def build_report(table: InputTable) -> DataFrame:
        parsed_dates = raw_tables[table].select(
            *(parse_date(name).alias(name) for name in table.text_dates)
        )
        metrics = {
            name: [
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("violations"),
                F.min(name).alias("first_date"),
                F.max(name).alias("last_date"),
            ]
            for name in table.text_dates
        }
        return _compute_metrics(parsed_dates, table, "column_name", metrics)

    return build_report(SALES).unionByName(build_report(PROMOTIONS))


def count_duplicate_keys(raw_tables: RawTables) -> DataFrame:
    """Count the duplicate primary keys and resulting surplus rows in each table."""

    def build_report(table: InputTable) -> DataFrame:
        key_counts = (
            raw_tables[table].groupBy(*table.key).agg(count("*").alias("copies"))
        )
        return key_counts.agg(
            lit(table.label).alias("table_name"),
            sum_or_zero("copies").alias("row_count"),
            count_if(col("copies") > 1).alias("repeated_keys"),
            sum_or_zero(col("copies") - 1).alias("surplus_rows"),
        )

    return union_all(map(build_report, RAW_TABLES))


def _count_id_combinations(raw_tables: RawTables) -> DataFrame:
    """Count ``sales`` per product, store and promotion. Pre-aggregating shrinks later joins and avoids hot keys."""
    return raw_tables[SALES].groupBy(*FOREIGN_KEYS).agg(count("*").alias("sales"))


def find_unmatched_ids(raw_tables: RawTables) -> DataFrame:
    """Return the foreign keys in sales that have no matching master row, with the sales row count for each."""
    referenced_ids = (
        _count_id_combinations(raw_tables)
        .unpivot("sales", list(FOREIGN_KEYS), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(F.sum("sales").alias("sales_rows"))
        .where(col("key_value") != "")
    )
    master_ids = union_all(
        raw_tables[table].unpivot([], name, "key_name", "key_value")
        for name, table in FOREIGN_KEYS.items()
    )
    return referenced_ids.join(
        master_ids.distinct(), ["key_name", "key_value"], "left_anti"
    )


def missing_values(raw_tables: RawTables) -> DataFrame:
    """Count the null, NaN or empty values in each required column."""
    row_count = count("*").alias("row_count")

    def build_report(table: InputTable) -> DataFrame:
        metrics = {
            name: [row_count, count_if(any_missing({name: dtype})).alias("violations")]
            for name, dtype in table.required.items()
        }
        return _compute_metrics(raw_tables[table], table, "column_name", metrics)

    return union_all(map(build_report, RAW_TABLES))


def count_rule_violations(raw_tables: RawTables) -> DataFrame:
    """Count the rows that violate each business rule."""

    def build_report(table: InputTable) -> DataFrame:
        metrics = {
            name: [count_if(condition).alias("violations")]
            for name, condition in rule_violation_conditions(table).items()
        }
        return _compute_metrics(raw_tables[table], table, "rule_name", metrics)

    return union_all(map(build_report, RAW_TABLES))


def _count_master_matches(raw_tables: RawTables) -> DataFrame:
    """Count the matching rows in each master per id combination; ``weight`` is the resulting left-join fan-out."""
    combinations = _count_id_combinations(raw_tables)
    fanout = lit(1)
    for name, table in FOREIGN_KEYS.items():
        match_counts = (
            raw_tables[table].groupBy(name).agg(count("*").alias(table.label))
        )
        combinations = combinations.join(match_counts, name, "left")
        fanout *= coalesce(table.label, lit(1))
    return combinations.withColumn("weight", fanout)


def compute_join_cardinality(raw_tables: RawTables) -> DataFrame:
    """Report how joining raw sales to the raw master tables would change the row count.

    Multiplies match counts instead of running the join itself, whose output could be huge.
    """
    sales_count = col("sales")
    fanout = col("weight")
    is_unmatched = any_of(isnull(table.label) for table in MASTER_TABLES)
    return (
        _count_master_matches(raw_tables)
        .agg(
            sum_or_zero(sales_count).alias("sales_rows"),
            sum_or_zero(sales_count * fanout).alias("joined_rows"),
            sum_or_zero(when(fanout > 1, sales_count)).alias("multiplied_rows"),
            sum_or_zero(when(is_unmatched, sales_count)).alias("unmatched_rows"),
        )
        .withColumn("passed", expr("joined_rows = sales_rows"))
    )


def _has_comparable_revenue() -> Column:
    return (isnull("reason") | (col("reason") == REVENUE_MISMATCH)) & (
        F.abs("revenue_diff") < float("inf")
    )


def compute_revenue_differences(sales: DataFrame, masters: Masters) -> DataFrame:
    """Reconcile revenue against quantity times net price per store, using only otherwise valid rows."""
    abs_diff = F.abs("revenue_diff")
    comparable_sales = validate_sales(sales, masters).where(_has_comparable_revenue())
    return (
        comparable_sales.groupBy("store_id")
        .agg(
            count("*").alias("checked_rows"),
            count_if(abs_diff == REVENUE_TOLERANCE).alias("one_cent_rows"),
            count_if(has_revenue_mismatch()).alias("failing_rows"),
            F.max(abs_diff).alias("max_abs_diff"),
            exact_sum("revenue_diff").alias("net_diff"),
        )
        .withColumn("passed", col("failing_rows") == 0)
    )


def build_gate_report(raw_tables: RawTables, missing_column_count: int) -> DataFrame:
    """Count violations for all ``GATE_CHECKS`` and flag the first failure as the one that stops a strict build.

    The sales table is scanned three times: for row-level checks, primary keys and foreign keys.
    """
    counts = union_all(
        [
            *(_count_row_violations(raw_tables, table) for table in RAW_TABLES),
            _count_id_violations(raw_tables),
        ]
    ).drop("table_name")
    counts = counts.union(
        count_duplicate_keys(raw_tables).select(lit("primary_keys"), "surplus_rows")
    )

    def build_check_result(check_no: int, name: str) -> Column:
        violation_count = sum_or_zero(
            when(col("check_name") == name, col("violations"))
        )
        violations = violation_count + (
            missing_column_count if name == "required_columns" else 0
        )
        return struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            violations.alias("violations"),
        )

    checks = array(
        *(
            build_check_result(check_no, name)
            for check_no, name in enumerate(GATE_CHECKS, start=1)
        )
    )
    report = counts.agg(checks.alias("checks")).select(inline("checks"))
    failed = col("violations") > 0
    cumulative_failures = count_if(failed).over(Window.orderBy("check_no"))
    return report.withColumns(
        {"passed": ~failed, "stops_build": failed & (cumulative_failures == 1)}
    )


def _count_row_violations(raw_tables: RawTables, table: InputTable) -> DataFrame:
    df = raw_tables[table]
    conditions_by_check = {
        "dates": [parse_date(name).isNull() for name in table.text_dates],
        "missing_values": [
            any_missing({name: dtype}) for name, dtype in table.required.items()
        ],
        "business_rules": rule_violation_conditions(table).values(),
    }
    if table is SALES:
        df = validate_sales(
            df, Masters.from_raw(*(raw_tables[master] for master in MASTER_TABLES))
        )
        conditions_by_check |= {
            "dates": [isnull("sales_date")],
            "revenue": [_has_comparable_revenue() & has_revenue_mismatch()],
        }
    metrics = {
        name: [sum(map(count_if, conditions)).alias("violations")]
        for name, conditions in conditions_by_check.items()
        if conditions
    }
    return _compute_metrics(df, table, "check_name", metrics)


def _count_id_violations(raw_tables: RawTables) -> DataFrame:
    unmatched_ids = (
        when(isnull(table.label), nullif(name, lit("")))
        for name, table in FOREIGN_KEYS.items()
    )
    metrics = {
        "foreign_keys": [sum(map(count_distinct, unmatched_ids)).alias("violations")],
        "join_cardinality": [expr("sum(sales * (weight - 1)) AS violations")],
    }
    return _compute_metrics(
        _count_master_matches(raw_tables), SALES, "check_name", metrics
    )
