"""Build the retail dataset and provide the loaders that downstream jobs use."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.errors import DataQualityError
from shelfcast.operators import cleaning
from shelfcast.operators.keys import union_all
from shelfcast.operators.masters import USABLE, classify_master_rows
from shelfcast.operators.series import get_max_date, get_latest_rows
from shelfcast.operators.table_checks import (
    run_dataset_checks,
    require_complete_extra_columns,
    require_no_violations,
)
from shelfcast.plans.quality.gates import enforce_input_gate
from shelfcast.plans.workspace import Stage, Workspace
from shelfcast.schemas import (
    MASTER_TABLES,
    SALES,
    SERIES_DAY_KEY,
    SERIES_MONTH_KEY,
    STORAGE_ORDER,
)
from shelfcast.session import (
    HUGE_METHOD_LIMIT_CONF,
    cached,
    run_concurrently,
    running_with,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import (
    ZSTD_WRITE_OPTIONS,
    Location,
    materialize,
    working_folder,
)
from shelfcast.sources.tables import StoredTable

log = logging.getLogger(__name__)

SALES_QUARANTINE = "sales_quarantine"
MASTER_QUARANTINE = "master_quarantine"
# Watermarks stored with the dataset: its max sales date and the max received_at ingested from the feed.
LAST_DATE, FEED_UNTIL = "last_date", "feed_until"


def retail_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the validated, priced dataset for downstream jobs, with one row per store, product and day.

    Writes ``retail_dataset`` and sends rejected rows to ``sales_quarantine`` and ``master_quarantine``.
    With ``settings.strict`` nothing is quarantined: the job fails on the first failed input check, before writing.
    """
    return DATASET_STAGE.rebuild(Workspace(spark, input_dir, output_dir, settings))


def sales_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the raw sales rows excluded from the dataset, with the reason, so they can be fixed upstream."""
    workspace = Workspace(spark, input_dir, output_dir)
    with working_folder(spark) as work_dir:
        validated_df = materialize(
            cleaning.validate_sales(workspace.read(SALES), workspace.masters), work_dir
        )
        return _store_excluded_rows(
            workspace,
            validated_df,
            cleaning.deduplicate_with_counts(cleaning.filter_valid_rows(validated_df)),
            work_dir,
        )


def master_row_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the status of each distinct product, store and promotion row: usable, or the rejection reason."""
    return _get_master_statuses(Workspace(spark, input_dir)).drop("record")


def write_dataset(
    workspace: Workspace, table: StoredTable, sales: DataFrame | None = None
) -> DataFrame:
    """Write the dataset for ``sales`` (default: the full feed). It is marked complete only after its checks pass.

    The feed is validated once and shuffled once. Rows are deduplicated and sorted while still narrow, and master
    attributes are joined last. The deduplicated rows also become the table's ledger, which retains each row's
    ``received_at`` for later merges.
    """
    if workspace.settings.strict:
        enforce_input_gate(workspace)
    sales = workspace.read(SALES) if sales is None else sales
    feed_metrics = Observation()
    with working_folder(workspace.spark) as work_dir, ExitStack() as stack:
        validated_df = cleaning.validate_sales(sales, workspace.masters)
        validated_df = materialize(
            validated_df.observe(
                feed_metrics, count("*").alias("rows"), feed_watermark()
            ),
            work_dir,
            **ZSTD_WRITE_OPTIONS,
        )
        valid_df = cleaning.filter_valid_rows(validated_df)
        # Cache rather than materialize to preserve the range partitioning and sort order for the write.
        deduplicated_df = cleaning.deduplicate_by_month(
            valid_df, materialize(cleaning.find_skewed_months(valid_df), work_dir)
        )
        stack.enter_context(cached(deduplicated_df))
        summary = deduplicated_df.agg(*_summary_aggregates()).first()
        _log_summary(*summary)

        def reconcile_row_counts(dataset_df: DataFrame) -> None:
            quarantined_count = _store_excluded_rows(
                workspace, validated_df, deduplicated_df, work_dir
            ).count()
            input_count = feed_metrics.get["rows"]
            log.info("quarantined %d of %d sales rows", quarantined_count, input_count)
            if unaccounted_count := abs(
                input_count - dataset_df.count() - quarantined_count
            ):
                raise DataQualityError(
                    "the dataset", "unaccounted_rows", unaccounted_count
                )

        def audit_dataset(dataset_df: DataFrame) -> None:
            actions = [
                lambda: reconcile_row_counts(dataset_df),
                lambda: require_no_violations(
                    run_dataset_checks(dataset_df), "the dataset"
                ),
                lambda: require_complete_extra_columns(dataset_df),
                lambda: _quarantine_masters(workspace),
            ]
            run_concurrently(workspace.spark, actions)

        enriched_df = cleaning.describe_sales(
            deduplicated_df.drop("contenders", "received_at"), workspace.masters
        )
        dataset_df = enriched_df.orderBy(*SERIES_MONTH_KEY, "date").drop("_month")
        watermarks = {
            LAST_DATE: summary[LAST_DATE],
            FEED_UNTIL: feed_metrics.get[FEED_UNTIL],
        }
        ledger = table.attach_ledger(deduplicated_df.select(*SALES.columns))
        return table.replace(
            dataset_df, audit_dataset, watermarks, ledger, is_sorted=True
        )


DATASET_STAGE = Stage("retail_dataset", write_dataset, SERIES_DAY_KEY, STORAGE_ORDER)


def last_date_watermark() -> Column:
    return F.max("date").cast("string").alias(LAST_DATE)


def feed_watermark() -> Column:
    return F.max("received_at").cast("string").alias(FEED_UNTIL)


def load_dataset(workspace: Workspace, sort_columns: Sequence[str] = ()) -> DataFrame:
    """Return the stored dataset or, for an ad hoc report, a lazy DataFrame that Spark can prune.

    ``sort_columns`` are the columns that the caller will sort by; see ``clean_sales``.
    """
    if workspace.stores_stages:
        return DATASET_STAGE.load(workspace)
    if workspace.winners is not None:
        return cleaning.describe_sales(workspace.winners, workspace.masters)
    return cleaning.clean_sales(workspace.read(SALES), workspace.masters, sort_columns)


def get_last_sales_date(workspace: Workspace) -> date | None:
    """Return the dataset's max date, using the stored watermark if available.

    Ad hoc reports can use the valid sales directly, since deduplication never removes a date.
    """
    if not workspace.stores_stages:
        return get_max_date(
            _read_valid_sales(workspace)
            if workspace.winners is None
            else workspace.winners
        )
    dataset_df = DATASET_STAGE.load(workspace)
    watermark = DATASET_STAGE.table(workspace).marks().get(LAST_DATE)
    return date.fromisoformat(watermark) if watermark else get_max_date(dataset_df)


def load_feed_by_series(workspace: Workspace) -> DataFrame:
    """Return deduplicated sales without master attributes. Per-series windows need no additional shuffle."""
    if workspace.winners is not None:
        return workspace.winners
    return cleaning.deduplicate_by_series(
        _read_valid_sales(workspace), workspace.crowded
    )


@contextmanager
def sharing_feed(workspace: Workspace) -> Iterator[None]:
    """Cache the deduplicated feed within the block, so an ad hoc report validates and shuffles it only once."""
    with ExitStack() as stack:
        if not workspace.stores_stages and workspace.winners is None:
            stack.enter_context(running_with(workspace.spark, HUGE_METHOD_LIMIT_CONF))
            workspace.winners = stack.enter_context(
                cached(load_feed_by_series(workspace))
            )
            stack.callback(setattr, workspace, "winners", None)
        yield


def load_latest_dataset_rows(workspace: Workspace, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` dataset rows per series. Ad hoc reports filter before joining the masters."""
    if workspace.stores_stages:
        return get_latest_rows(DATASET_STAGE.load(workspace), num_rows)
    latest_df = get_latest_rows(load_feed_by_series(workspace), num_rows)
    return cleaning.describe_sales(latest_df, workspace.masters)


def log_dataset_summary(dataset_df: DataFrame) -> None:
    """Log the row count, date range and totals of a dataset."""
    _log_summary(*dataset_df.agg(*_summary_aggregates()).first())


def _summary_aggregates() -> list[Column]:
    return [
        count("*"),
        F.min("date").cast("string"),
        last_date_watermark(),
        F.sum("qty"),
        F.round(F.sum("revenue"), 2),
    ]


def _log_summary(*metrics) -> None:
    log.info("dataset: %s rows from %s to %s, total qty %s, total revenue %s", *metrics)


def _read_valid_sales(workspace: Workspace) -> DataFrame:
    return cleaning.get_valid_sales(workspace.read(SALES), workspace.masters)


def _get_master_statuses(workspace: Workspace) -> DataFrame:
    return union_all(
        classify_master_rows(workspace.inputs.read(table), table)
        for table in MASTER_TABLES
    )


def _quarantine_masters(workspace: Workspace) -> None:
    workspace.store(
        MASTER_QUARANTINE,
        _get_master_statuses(workspace).where(col("status") != USABLE),
    )


def _store_excluded_rows(
    workspace: Workspace,
    validated_df: DataFrame,
    deduplicated_df: DataFrame,
    work_dir: Location,
) -> DataFrame:
    """Write the sales quarantine. Duplicate keys are materialized first so Spark can pick a join strategy by size."""
    duplicate_keys_df = materialize(deduplicated_df.where("contenders > 1"), work_dir)
    return workspace.store(
        SALES_QUARANTINE, cleaning.left_out_sales(validated_df, duplicate_keys_df)
    )
