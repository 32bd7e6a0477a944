"""Spark session configuration and helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A product table too large to broadcast needs a shuffle join on product_id, whose partitioning downstream
    # steps reuse. By default Spark preserves that partitioning instead of splitting a skewed partition.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Sales rows are 10-50x larger in a sort than in a file or shuffle, so default-sized tasks spill.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen produces for wide tables.
HUGE_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# A week of random forest predictions exceeds the method size limit: codegen would run, fail to compile and fall back.
NO_WHOLE_STAGE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}
# Without this, shuffle files stay on disk until the application next runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
FEED_BYTES_PER_PARTITION = 4 << 20
INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs and micro-batches repeat the same cleaning stages, so let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a session builder tuned for the jobs. Master, memory and directories are left to the cluster config."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_CONF)


def enable_skew_handling(spark: SparkSession) -> None:
    """Enable adaptive skew join handling without overriding explicitly set values."""
    _set_conf_defaults(spark, SKEW_CONF)


def configure_task_size(spark: SparkSession, feed_bytes: int) -> None:
    """Keep tasks small enough to sort in memory, without overriding explicitly set sizes.

    The initial shuffle partition count is only ever increased; AQE coalesces partitions that turn out small.
    """
    _set_conf_defaults(spark, TASK_SIZE_CONF)
    if (
        required_partitions := feed_bytes // FEED_BYTES_PER_PARTITION
    ) > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_CONF_KEY, str(required_partitions))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count of a shuffle that does not specify its own."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_CONF_KEY, "1")
    return max(
        int(initial_partitions), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def running_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, skipping keys that are already set."""
    added_keys = _set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block, preserving partitioning and sort order.

    On exit, unpersist the cache and delete its upstream shuffle files, which Spark would otherwise retain.
    """
    rows.persist()
    try:
        rows.count()
        lineage_rdd = rows.select("*").rdd
        yield rows
    finally:
        rows.unpersist()
    lineage_rdd.cleanShuffleDependencies(blocking=True)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from in-memory rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently, one driver thread each.

    Waits for all actions to finish and returns their results in order. They inherit the caller's job group.
    """
    tasks = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [future.result() for future in futures]
