"""Data quality gate that the raw tables must pass in strict mode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfcast.errors import DataQualityError
from shelfcast.operators.cleaning import REVENUE_MISMATCH, get_invalid_sales
from shelfcast.operators.findings import (
    FINDING_COLUMNS,
    describe_finding,
    find_offending_values,
)
from shelfcast.operators.input_checks import RawTables, build_gate_report
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import RAW_TABLES, SALES

EXAMPLES_PER_FAILURE = 5


def run_input_gate(workspace: Workspace) -> DataFrame:
    """Run the input checks and return one row per check, even if required columns are missing."""
    return build_gate_report(
        _read_raw_tables(workspace), len(_describe_missing_columns(workspace))
    )


def enforce_input_gate(workspace: Workspace) -> None:
    """Raise on the first failed check, reporting the offending tables, columns and most frequent values."""
    if missing_columns := _describe_missing_columns(workspace):
        raise DataQualityError(
            "the input", "required_columns", len(missing_columns), missing_columns
        )
    if failed_check := run_input_gate(workspace).where("stops_build").first():
        examples = _get_failure_examples(workspace, failed_check.check_name)
        raise DataQualityError(
            "the input", failed_check.check_name, failed_check.violations, examples
        )


def _read_raw_tables(workspace: Workspace) -> RawTables:
    return {table: workspace.inputs.read_padded(table) for table in RAW_TABLES}


def _describe_missing_columns(workspace: Workspace) -> list[str]:
    inputs = workspace.inputs
    return [
        f"{table.label}.{name} is absent"
        for table in RAW_TABLES
        for name in inputs.absent_columns(table)
    ]


def _get_failure_examples(workspace: Workspace, check_name: str) -> list[str]:
    raw_tables = _read_raw_tables(workspace)
    if check_name == "revenue":
        mismatched_df = get_invalid_sales(raw_tables[SALES], workspace.masters).where(
            col("reason") == REVENUE_MISMATCH
        )
        return [
            f"sales.revenue = {row.revenue} for {row.product_id!r} in {row.store_id!r} on {row.date}"
            for row in mismatched_df.take(EXAMPLES_PER_FAILURE)
        ]
    findings_df = find_offending_values(raw_tables).where(
        col("check_name") == check_name
    )
    top_findings = findings_df.orderBy(desc("row_count"), *FINDING_COLUMNS).take(
        EXAMPLES_PER_FAILURE
    )
    return list(map(describe_finding, top_findings))
