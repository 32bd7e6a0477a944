"""Running totals, updated incrementally by each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfcast.sources.folders import materialize, working_folder
from shelfcast.sources.tables import Watermarks, StoredTable

LAST_BATCH = "last_batch"


def merge_into_totals(
    totals_table: StoredTable,
    subtotals_df: DataFrame,
    aggregates: Sequence[Column],
    batch_id: int,
    marks: Watermarks | None = None,
) -> None:
    """Merge one batch's ``subtotals_df`` into ``totals_table`` by key, exactly once.

    The batch ID is committed atomically with the new totals, so a replayed batch is a no-op and earlier batches
    are never reread. The ``aggregates`` must preserve the names and types of their columns.
    """
    if totals_table.marks().get(LAST_BATCH, -1) >= batch_id:
        return
    with working_folder(subtotals_df.sparkSession) as work_dir:
        if totals_table.is_complete():
            incoming_df = materialize(subtotals_df, work_dir)
            subtotals_df = incoming_df.unionByName(
                totals_table.read(matching=incoming_df.select(*totals_table.key))
            )
        totals_table.upsert(
            subtotals_df.groupBy(*totals_table.key).agg(*aggregates),
            {LAST_BATCH: batch_id, **(marks or {})},
        )
