"""Streaming jobs that monitor input before cleaning: the raw sales feed and manually uploaded sales files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    to_date,
)

from shelfcast.functions.aggregates import sum_or_zero, sum_columns
from shelfcast.functions.values import any_missing, parse_date
from shelfcast.operators.keys import union_all
from shelfcast.operators.uploads import (
    files_of,
    split_records,
    typed_rows,
    upload_faults,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SALES, UPLOADS
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Location, materialize, working_folder
from shelfcast.sources.tables import AppendedTable
from shelfcast.streaming.runner import Stream
from shelfcast.streaming.totals import merge_into_totals

# The feed is nightly, so a row is on time up to the day after the sale.
EXPECTED_DELAY_DAYS = 1
MAX_FILE_ID = "greatest_file_id"


def stream_feed_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor the raw sales feed per store and arrival date for volume, missing values, invalid dates and late rows.

    Spark keeps the counters as streaming state, and each batch upserts the updated ones into ``feed_monitor/counts``.
    """
    stream = Stream(Workspace(spark, input_dir, output_dir, settings), "feed_monitor")
    counts_table = stream.table("counts", ["arrival_date", "store_id"])
    counts_df = (
        stream.read(SALES)
        .withColumn("arrival_date", to_date("received_at"))
        .withColumn("delay", datediff("arrival_date", parse_date("date")))
        .groupBy("arrival_date", _raw_store_id())
        .agg(
            count("*").alias("row_count"),
            count_if(any_missing(SALES.columns)).alias("incomplete_rows"),
            count_if(isnull("delay")).alias("bad_date_rows"),
            count_if(col("delay") > EXPECTED_DELAY_DAYS).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    stream.run(
        counts_df,
        lambda batch_df, _: counts_table.upsert(_reduce_partitions(batch_df)),
        output_mode="update",
    )
    return counts_table.read()


def stream_sales_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each uploaded sales file exactly once as it arrives, and maintain running totals per store.

    Typed records are appended to ``live_uploads/records``, and rejected files and malformed records to
    ``live_uploads/quarantine``. A file belongs to one batch only, so file counts in ``live_uploads/totals`` are additive.
    The stream is stateless and does not shuffle file contents. File IDs normally increase, so a batch is only checked
    for redelivered uploads if it has an ID at or below the stored high-water mark.
    """
    stream = Stream(Workspace(spark, input_dir, output_dir, settings), "live_uploads")
    records_table = AppendedTable(stream.folder / "records")
    quarantine_table = AppendedTable(stream.folder / "quarantine")
    totals_table = stream.table("totals", ["store_id"])
    aggregates = [
        *sum_columns("file_count", "record_count", "incomplete_records", "qty"),
        F.max("last_date").alias("last_date"),
    ]

    def drop_redelivered_files(
        files_df: DataFrame, batch_id: int, work_dir: Location
    ) -> DataFrame:
        ingested_df = union_all(
            table.read().select("batch_id", "file_id")
            for table in (records_table, quarantine_table)
        )
        previous_ids_df = ingested_df.where(col("batch_id") < batch_id).select(
            "file_id"
        )
        redelivered_df = materialize(
            previous_ids_df.join(
                files_df.select("file_id"), "file_id", "left_semi"
            ).distinct(),
            work_dir,
        )
        return files_df.join(redelivered_df, "file_id", "left_anti")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = files_df.agg(F.min("file_id"), F.max("file_id")).first()
        with working_folder(spark) as work_dir:
            if min_id is not None and min_id <= totals_table.marks().get(
                MAX_FILE_ID, min_id - 1
            ):
                in_range_df = files_df.where(col("file_id").between(min_id, max_id))
                files_df = drop_redelivered_files(in_range_df, batch_id, work_dir)
            records_df = split_records(files_df)
            quarantine_table.append(upload_faults(files_df, records_df), batch_id)
            subtotals_df = _compute_store_subtotals(
                records_table.append(typed_rows(records_df, SALES), batch_id)
            )
            merge_into_totals(
                totals_table, subtotals_df, aggregates, batch_id, {MAX_FILE_ID: max_id}
            )

    stream.run(files_of(stream.read(UPLOADS), SALES), process_batch)
    return totals_table.read()


def _reduce_partitions(batch_df: DataFrame) -> DataFrame:
    """Coalesce a stateful batch, which would otherwise write one file per shuffle partition however small it is."""
    return batch_df.coalesce(batch_df.sparkSession.sparkContext.defaultParallelism)


def _raw_store_id() -> Column:
    return coalesce("store_id", lit("")).alias("store_id")


def _compute_store_subtotals(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy(_raw_store_id()).agg(
        count_distinct("file_id").alias("file_count"),
        count("*").alias("record_count"),
        count_if(any_missing(dict(records_df.dtypes))).alias("incomplete_records"),
        sum_or_zero("qty").alias("qty"),
        F.max("date").alias("last_date"),
    )
