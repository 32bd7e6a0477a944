"""Ingest the CSV files that are uploaded manually alongside the nightly feed."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.uploads import (
    file_report,
    files_of,
    missing_columns,
    split_records,
    typed_rows,
    upload_faults,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import PRODUCTS, RAW_TABLES, SALES, UPLOADS, InputTable
from shelfcast.sources.folders import materialize
from shelfcast.sources.inputs import Inputs


def load_raw_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded files into typed tables, matching columns by header name, and return a per-file report.

    Writes ``uploaded_sales``, ``uploaded_products``, ``uploaded_stores`` and ``uploaded_promotions``. Rejected
    files and malformed records go to ``upload_quarantine`` without blocking the rest of the load.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    uploads_df = workspace.inputs.read(UPLOADS)
    records_df = materialize(split_records(uploads_df))
    typed_tables = {
        f"uploaded_{table.label}": typed_rows(records_df, table) for table in RAW_TABLES
    }
    workspace.store_all(
        {**typed_tables, "upload_quarantine": upload_faults(uploads_df, records_df)}
    )
    return file_report(uploads_df, records_df)


def load_sales_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the uploaded sales files into typed rows, regardless of column order, quoting or line endings."""
    return _read_uploaded_rows(Inputs(spark, input_dir), SALES)


def load_product_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the uploaded product files into typed rows, preserving names verbatim."""
    return _read_uploaded_rows(Inputs(spark, input_dir), PRODUCTS)


def check_required_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the required columns missing from each uploaded file, so the sender can fix it."""
    return missing_columns(Inputs(spark, input_dir).read(UPLOADS))


def _read_uploaded_rows(inputs: Inputs, table: InputTable) -> DataFrame:
    return typed_rows(split_records(files_of(inputs.read(UPLOADS), table)), table)
