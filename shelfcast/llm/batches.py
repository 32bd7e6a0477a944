"""Helpers for running NumPy and Arrow code in Spark tasks on batches of a few megabytes of text."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm.rows import sanitized_text, with_struct_fields
from shelfcast.session import enable_skew_handling
from shelfcast.sources.shipping import ship_package

BATCH_BYTES = 3 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to executors, and enable skew handling and small Arrow batches unless already configured."""
    ship_package(spark)
    enable_skew_handling(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each job's shuffle files once the job has written its result."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _split_batch(texts: pa.Array) -> Iterator[slice]:
    """Split an oversized batch on row boundaries so that memory usage does not depend on the session config."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // BATCH_BYTES, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def add_text_columns(
    docs: DataFrame, schema_ddl: str, batch_fn: Callable[[pa.Array], dict]
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``batch_fn`` maps a batch of texts to one value per text for each column."""
    configure_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in _split_batch(texts):
                values = batch_fn(texts[batch_slice])
                columns = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return with_struct_fields(
        docs, arrow_udf(compute_columns, schema)(sanitized_text())
    )


def flat_map_texts(
    docs: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    *columns: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of ``columns`` and ``text``, returning rows that match ``schema_ddl``."""
    configure_workers(docs.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch["text"]):
                yield batch_fn(batch[batch_slice])

    return docs.select(*columns, sanitized_text().alias("text")).mapInArrow(
        map_batches, schema_ddl
    )


def to_list_array(
    row_indices: np.ndarray, num_rows: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
