"""Report the table, columns and values behind each failed input check, so the data can be fixed at the source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.functions.rules import RULE_COLUMNS, rule_violation_conditions
from shelfcast.functions.values import any_missing, parse_date
from shelfcast.operators.input_checks import RawTables, find_unmatched_ids
from shelfcast.operators.keys import union_all
from shelfcast.schemas import RAW_TABLES, SALES, InputTable

FINDING_COLUMNS = ["check_name", "table_name", "column_names", "bad_text", "bad_number"]


def find_offending_values(raw_tables: RawTables) -> DataFrame:
    """Return one row per check, table, column set and distinct offending value, with its ``row_count``.

    Strings go in ``bad_text``, one element per column, and numbers in ``bad_number``. Both are null for a missing value.
    """
    unmatched_df = find_unmatched_ids(raw_tables).select(
        lit("foreign_keys"),
        lit(SALES.label),
        array("key_name"),
        array("key_value"),
        lit(None),
        "sales_rows",
    )
    table_findings = (
        check(raw_tables[table], table)
        for table in RAW_TABLES
        for check in (_find_row_violations, _find_duplicate_keys)
    )
    return union_all(table_findings).union(unmatched_df)


def describe_finding(finding: Row) -> str:
    """Format a row from ``find_offending_values`` as a human-readable message."""
    values = finding.bad_text or (
        [] if finding.bad_number is None else [finding.bad_number]
    )
    detail = f"= {', '.join(map(repr, values))}" if values else "is missing"
    return f"{finding.table_name}.{', '.join(finding.column_names)} {detail} in {finding.row_count} row(s)"


def _build_finding(
    check_name: str, table: InputTable, columns: Sequence[str], with_values: bool = True
) -> Column:
    is_string = table.columns[columns[0]] == "string"
    values = [
        lit(check_name),
        lit(table.label),
        lit(list(columns)),
        (array(*columns) if with_values and is_string else lit(None)).cast(
            "array<string>"
        ),
        (col(columns[0]) if with_values and not is_string else lit(None)).cast(
            "double"
        ),
    ]
    return struct(*(value.alias(name) for name, value in zip(FINDING_COLUMNS, values)))


def _find_row_violations(rows: DataFrame, table: InputTable) -> DataFrame:
    """Run all row-level checks (dates, missing values and business rules) in a single scan."""
    violations = [
        *(
            when(parse_date(name).isNull(), _build_finding("dates", table, [name]))
            for name in table.text_dates
        ),
        *(
            when(
                any_missing({name: dtype}),
                _build_finding("missing_values", table, [name], with_values=False),
            )
            for name, dtype in table.required.items()
        ),
        *(
            when(
                is_violated, _build_finding("business_rules", table, RULE_COLUMNS[rule])
            )
            for rule, is_violated in rule_violation_conditions(table).items()
        ),
    ]
    findings_df = rows.where(coalesce(*violations).isNotNull()).select(
        inline(array_compact(array(*violations)))
    )
    return findings_df.groupBy(*FINDING_COLUMNS).agg(count("*").alias("row_count"))


def _find_duplicate_keys(rows: DataFrame, table: InputTable) -> DataFrame:
    duplicates_df = (
        rows.groupBy(*table.key)
        .agg(count("*").alias("row_count"))
        .where("row_count > 1")
    )
    return duplicates_df.withColumn(
        "finding", _build_finding("primary_keys", table, table.key)
    ).select("finding.*", "row_count")
