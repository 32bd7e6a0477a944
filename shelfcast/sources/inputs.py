"""Read input tables from Parquet or CSV, matching columns to the declared schema by name."""

import re
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, min_by

from shelfcast.errors import MissingInputError
from shelfcast.schemas import SALES, InputTable
from shelfcast.sources.folders import Location


def file_modification_time() -> Column:
    """Return the source file's modification time, the fallback for sales without a ``received_at`` column."""
    return col("_metadata.file_modification_time").cast("timestamp_ntz")


def _with_arrival_time(sales: DataFrame) -> DataFrame:
    return (
        sales
        if "received_at" in sales.columns
        else sales.withColumn("received_at", file_modification_time())
    )


def _escape_glob_path(file_url: str) -> str:
    """Decode a file URL and escape its glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file_url))


class Inputs:
    """Reader for an input folder. Each table is a file or folder named ``<name>.parquet`` or ``<name>.csv``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self._opened: dict[InputTable, list[DataFrame]] = {}

    def locate(self, table: InputTable) -> Location:
        """Return the location of ``table``. Raise if it is missing; jobs never substitute placeholder data."""
        for extension in ("parquet", "csv"):
            location = self.folder / f"{table.file_name}.{extension}"
            if location.exists():
                return location
        raise MissingInputError(
            f"{self.folder.path} has no {table.file_name}.parquet and no {table.file_name}.csv"
        )

    def size(self, table: InputTable) -> int:
        """Return the table's stored size in bytes, or 0 if it is missing."""
        try:
            return self.locate(table).size()
        except MissingInputError:
            return 0

    def absent_columns(self, table: InputTable) -> list[str]:
        """Return the required columns missing from the stored table or from any of its CSV files."""
        return [
            name
            for name in table.required
            if any(name not in df.columns for df in self._parts(table))
        ]

    def require_columns(self, table: InputTable) -> None:
        """Raise if the stored table is missing a required column."""
        if missing_columns := self.absent_columns(table):
            raise MissingInputError(
                f"{table.file_name} lacks the column(s) {', '.join(missing_columns)}"
            )

    def read(self, table: InputTable, keep_extra_columns: bool = False) -> DataFrame:
        """Read ``table`` with its declared schema and optionally its extra columns. Raise if a required one is missing."""
        self.require_columns(table)
        return self.read_padded(table, keep_extra_columns)

    def read_padded(
        self, table: InputTable, keep_extra_columns: bool = False
    ) -> DataFrame:
        """Like ``read``, but fill missing columns with nulls so that quality reports can still run."""
        df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), self._parts(table)
        )
        source_exprs = {
            name: name if name in df.columns else "NULL" for name in table.columns
        }
        cast_exprs = [
            f"try_cast({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
        extra_columns = [
            name
            for name in df.columns
            if keep_extra_columns and name not in table.columns
        ]
        # Replace dots and backticks in column names, which Spark would parse as syntax.
        extra_exprs = [
            f"`{name.replace('`', '``')}` AS `{re.sub('[.`]', '_', name)}`"
            for name in extra_columns
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def _parts(self, table: InputTable) -> list[DataFrame]:
        """Return the raw table as one DataFrame per group of files with the same columns."""
        if table not in self._opened:
            path = self.locate(table).path
            if path.endswith(".parquet"):
                dfs = [self.spark.read.parquet(path)]
            else:
                dfs = [
                    self._scan_csv(files, table)
                    for files in self._files_by_header(path)
                ]
            self._opened[table] = (
                list(map(_with_arrival_time, dfs)) if table is SALES else dfs
            )
        return self._opened[table]

    def _files_by_header(self, path: str) -> list[list[str]]:
        """Group CSV files by header. Spark binds columns by position, so each group must be read separately."""
        if not Location(self.spark, path).is_folder():
            return [[path]]
        lines_df = self.spark.read.text(path).where(
            "_metadata.file_block_start = 0 AND trim(value) <> ''"
        )
        numbered_df = lines_df.selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS line_no"
        )
        headers_df = numbered_df.groupBy("file_path").agg(
            min_by("value", "line_no").alias("header")
        )
        file_groups = sorted(
            headers_df.groupBy("header").agg(collect_list("file_path")).collect()
        )
        return [list(map(_escape_glob_path, files)) for _, files in file_groups] or [
            [path]
        ]

    def _scan_csv(self, paths: list[str], table: InputTable) -> DataFrame:
        """Read CSV files with all columns as strings.

        Names in master tables may span lines. Sales have no free text, so they skip ``multiLine`` and stay splittable.
        """
        reader = self.spark.read.options(header=True, enforceSchema=False, escape='"')
        if table is SALES:
            return reader.csv(paths)
        # Without an explicit lineSep, Spark normalizes the line breaks inside quoted values.
        df = reader.csv(paths, multiLine=True, lineSep="\n")
        return (
            reader.csv(paths, multiLine=True, lineSep="\r\n")
            if df.columns[-1].endswith("\r")
            else df
        )
