"""Helpers for running the SQL definitions in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast import sql_definitions


def run_query(
    folder: str | Path, statement: str, query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run ``statement`` over the Parquet tables in ``folder``, store it as ``result``, and return the output of ``query``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        connection.execute(f"CREATE TABLE result AS {statement}")
        return connection.sql(query).to_arrow_table()


def run_sql_definition(
    folder: str | Path, name: str, query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the SQL definition ``name`` with ``run_query``."""
    return run_query(folder, sql_definitions.build_query(name), query)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, allowing for floating-point summation error."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_types, expected_types = (
        [(field.name, _type_name(field.type)) for field in t.schema] for t in tables
    )
    assert actual_types == expected_types
    pd.testing.assert_frame_equal(*map(_in_order, tables), rtol=1e-10, atol=1e-9)


def to_sorted_tuples(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of a small table as plain tuples, sorted with nulls first."""
    rows = (table.select(*columns) if columns else table).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _in_order(table: pa.Table) -> pd.DataFrame:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    pdf = table.to_pandas(date_as_object=False)
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = [str(value) for value in table[field.name].to_pylist()]
    for name in float_columns:
        pdf[f"{name} is null"] = table[name].is_null().to_numpy()
    exact_columns = [name for name in pdf.columns if name not in float_columns]
    return pdf.sort_values(exact_columns + float_columns, ignore_index=True)
