"""Shuffle one record per corpus word as compressed blocks.

As individual Spark rows, these records would be many times larger than the source text. A packet is a single row
that holds all of a batch's records for one address in columnar form.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm.arrays import run_starts

PACKET_SCHEMA = "address long, records int, content binary"
RECORDS_PER_CHUNK = 1 << 18

Handler = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Route:
    """Routes records of 64-bit integers to addresses 0 through ``addresses`` - 1.

    Each batch is split into at most ``fan_out`` packets, so packets stay large regardless of corpus size. If there
    are more addresses than that, routing takes several shuffles, each of which narrows the address range.
    """

    addresses: int
    fan_out: int = 512

    @classmethod
    def even(cls, addresses: int) -> "Route":
        """Create a route with the default number of shuffles and the same fan-out in each.

        This gives the first shuffle enough address ranges for ``divide`` to split evenly.
        """
        return cls(
            addresses, math.ceil(addresses ** (1 / len(cls(addresses)._range_widths())))
        )

    def send(self, addresses: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Build the packets that route each record to its address. Runs inside a task."""
        return _build_packets(
            np.stack([addresses, *columns], dtype=np.int64), self._range_widths()[0]
        )

    def divide(self, packets: DataFrame, parts: int) -> list[DataFrame]:
        """Split packets into up to ``parts`` DataFrames to receive sequentially. An address is never split."""
        width = self._range_widths()[0]
        range_starts = range(0, self.addresses, width)[:parts]
        return [
            packets.where(col("address") % (parts * width) == start)
            for start in range_starts
        ]

    def receive(
        self,
        packets: DataFrame,
        handler: Handler,
        schema: str = PACKET_SCHEMA,
        divisible: bool = False,
    ) -> DataFrame:
        """Call ``handler(address, portions)`` for each address with records. Each portion has one row per column sent.

        If ``divisible`` is true, Spark may split the records of a skewed address across several calls.
        """
        for width, next_width in pairwise(self._range_widths()):
            # Salt by source partition so each task gets the same records even if a retried sender batches differently.
            repartitioned = packets.repartition("address", spark_partition_id() % width)
            packets = _apply_per_address(
                repartitioned, partial(_forward_packets, next_width), PACKET_SCHEMA
            )
        shuffled = (
            packets.hint("rebalance", "address")
            if divisible
            else packets.repartition("address")
        )
        return _apply_per_address(
            shuffled,
            lambda address, portions: handler(address, (p[1:] for p in portions)),
            schema,
        )

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.addresses:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _forward_packets(
    width: int, _address: int, portions: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    return (_build_packets(portion, width) for portion in portions)


def _build_packets(table: np.ndarray, width: int) -> pa.RecordBatch:
    """Build one packet per range of ``width`` addresses, keyed by the first address in the range."""
    range_ids = table[0] // width
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    starts = run_starts(range_ids[order])
    bounds = np.append(starts, len(order))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress(table.take(order[start:end], axis=1), compressor)
        for start, end in pairwise(bounds)
    ]
    columns = [
        range_ids[order[starts]] * width,
        np.diff(bounds).astype(np.int32),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["address", "records", "content"])


def _compress(table: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of each column as a separate block, so that small integers compress well."""
    planes = np.ascontiguousarray(
        table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1)
    )
    stream = compressor.compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes.reshape(-1, table.shape[1])
    ]
    return b"".join(blocks) + stream.flush()


def _unpack_chunks(packets: Iterable[dict]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    tables, n_records = [], 0
    for packet in packets:
        planes = np.frombuffer(
            decompressor.decompress(packet["content"]), np.uint8
        ).reshape(-1, 8, packet["records"])
        tables.append(
            np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[:, :, 0]
        )
        n_records += packet["records"]
        if n_records >= RECORDS_PER_CHUNK:
            yield np.hstack(tables)
            tables, n_records = [], 0
    if tables:
        yield np.hstack(tables)


def _apply_per_address(packets: DataFrame, handler: Handler, schema: str) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, and Arrow's pool retains memory allocated for the texts of earlier tasks.
        pa.default_memory_pool().release_unused()
        rows = (packet for batch in batches for packet in batch.to_pylist())
        for address, group in groupby(rows, itemgetter("address")):
            yield from handler(address, _unpack_chunks(group))

    return packets.sortWithinPartitions("address").mapInArrow(process_partition, schema)
