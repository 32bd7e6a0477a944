"""Build an inverted index of a corpus's word shingles and derive a compact profile for each document.

Shingles that occur in exactly the same documents share a posting list, which is stored once and weighted by the
number of those shingles. The overlap of two documents is then the total weight of the lists they share. A profile
holds its list ids from shortest list to longest, in a global order that is consistent across documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_128_digest

from shelfcast.llm.arrays import run_lengths, run_starts, mix64
from shelfcast.llm.batches import flat_map_texts, to_list_array
from shelfcast.llm.parcels import PACKET_SCHEMA, Route
from shelfcast.llm.words import SPLIT_ON_WHITESPACE, Words

PROFILE_SCHEMA = """
    doc_id long, size long, shared long, set_digest binary,
    lists array<long>, weights array<long>, prefix long, core long
"""
LIST_LENGTH_SENTINEL = 1 << 40
SAMPLES_PER_LONG_LIST = 32
MAX_HOT_SHINGLES = 1 << 20


@dataclass(frozen=True)
class IndexLayout:
    """Partitioning settings for the index. They do not affect results.

    Each bucket indexes the shingles of about ``bucket_bytes`` of text. Posting lists longer than ``longest_list`` are
    salted across all buckets. Each search task holds about ``block_rows`` queries and as many indexed documents.
    """

    bucket_bytes: int = 8 << 20
    longest_list: int = 10_000
    block_rows: int = 512


@dataclass(frozen=True)
class SpreadShingles:
    """Sorted hashes of hot shingles, whose posting lists are too long for one bucket, with their sampled frequencies."""

    hashes: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def detect(
        cls, docs: DataFrame, shingle_size: int, max_list_length: int
    ) -> "SpreadShingles":
        """Detect hot shingles from a sample. This only affects partitioning: a missed shingle is simply not salted."""

        def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {"hash": hash_shingles(batch["text"], shingle_size)[0]}
            )

        sample = docs.where(
            pmod(xxhash64("doc_id"), lit(max_list_length)) < SAMPLES_PER_LONG_LIST
        )
        counts = flat_map_texts(sample, "hash long", hash_batch).groupBy("hash").count()
        frequent = counts.where(col("count") >= SAMPLES_PER_LONG_LIST // 2)
        table = (
            frequent.orderBy(desc("count"), "hash")
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
            .sort_by("hash")
        )
        return cls(table["hash"].to_numpy(), table["count"].to_numpy())

    def frequency_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the sampled frequency of each shingle, or 0 if it is not hot."""
        if not len(self.hashes):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.hashes[:-1], shingles)
        return self.frequencies[indices] * (self.hashes[indices] == shingles)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each distinct shingle per text.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
    """
    words = Words.split(texts, SPLIT_ON_WHITESPACE)
    is_shingle_start = words.remaining >= shingle_size
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    shingles = words.gram_hashes(shingle_size)[is_shingle_start]
    doc_indices = words.owners[is_shingle_start]
    is_first = ~pd.Index(shingles + doc_indices).duplicated()
    return shingles[is_first], doc_indices[is_first]


def build_document_profiles(
    docs: DataFrame, shingle_size: int, threshold_pct: int, layout: IndexLayout
) -> DataFrame:
    """Return one row per ``doc_id`` with shingles: their count (``size``) and how many are ``shared`` with others.

    Only documents that share enough shingles to reach a similarity of ``threshold_pct`` get ``lists``, ``weights``
    and a ``set_digest``, which is equal for identical shingle sets. For prefix filtering, two similar documents have
    a posting list in common that is among the first ``prefix`` of both and the first ``core`` of the smaller one.
    """
    docs = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    route = Route(math.ceil(text_bytes / layout.bucket_bytes))
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        SpreadShingles.detect(docs, shingle_size, layout.longest_list)
    )

    def partition_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, doc_indices = hash_shingles(batch["text"], shingle_size)
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        buckets = shingles % route.addresses
        hot_indices = np.flatnonzero(hot_shingles.value.frequency_of(shingles))
        buckets[hot_indices] = mix64(doc_ids[hot_indices]) % route.addresses
        return route.send(buckets, shingles, doc_ids)

    def index_bucket(
        _bucket: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        postings = _build_postings(*np.hstack(list(chunks)), hot_shingles.value)
        yield route.send(mix64(postings[0]) % route.addresses, *postings)

    def build_profiles(
        _bucket: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_profile_batch(
            *_aggregate_weights(*np.hstack(list(chunks))), threshold_pct
        )

    return route.receive(
        route.receive(
            flat_map_texts(docs, PACKET_SCHEMA, partition_shingles, "doc_id"),
            index_bucket,
        ),
        build_profiles,
        PROFILE_SCHEMA,
    )


def _build_postings(
    shingles: np.ndarray, doc_ids: np.ndarray, hot_shingles: SpreadShingles
) -> np.ndarray:
    """Return stacked doc ids, list lengths, list ids and weights. Single-document shingles get list id 0, length 1."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    list_lengths = run_lengths(run_starts(shingles), len(shingles))
    is_singleton = (list_lengths == 1).repeat(list_lengths) & (
        hot_shingles.frequency_of(shingles) == 0
    )
    singleton_doc_ids, weights = np.unique(doc_ids[is_singleton], return_counts=True)
    singletons = np.stack(
        [
            singleton_doc_ids,
            np.ones_like(singleton_doc_ids),
            np.zeros_like(singleton_doc_ids),
            weights,
        ]
    )

    shingles = shingles[~is_singleton]
    doc_ids = doc_ids[~is_singleton]
    order = np.lexsort((doc_ids, shingles))
    distinct_indices = order[run_starts(shingles[order], doc_ids[order])]
    shingles = shingles[distinct_indices]
    doc_ids = doc_ids[distinct_indices]
    starts = run_starts(shingles)
    doc_counts = run_lengths(starts, len(shingles))
    frequencies = hot_shingles.frequency_of(shingles[starts])
    list_lengths = np.where(
        frequencies > 0, LIST_LENGTH_SENTINEL + frequencies, doc_counts
    )
    list_ids = np.where(
        frequencies > 0,
        shingles[starts],
        np.add.reduceat(mix64(doc_ids), starts) * (doc_counts > 1),
    )
    return np.hstack(
        [
            singletons,
            _aggregate_weights(
                doc_ids,
                list_lengths.repeat(doc_counts),
                list_ids.repeat(doc_counts),
                np.ones_like(doc_ids),
            ),
        ]
    )


def _aggregate_weights(
    doc_ids: np.ndarray,
    list_lengths: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum weights into one array column per (document, list) pair, sorted by document and then by list length."""
    order = np.lexsort((list_ids, list_lengths, doc_ids))
    starts = run_starts(doc_ids[order], list_ids[order])
    first = order[starts]
    return np.stack(
        [
            doc_ids[first],
            list_lengths[first],
            list_ids[first],
            np.add.reduceat(weights[order], starts),
        ]
    )


def _build_profile_batch(
    doc_ids: np.ndarray,
    list_lengths: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
    threshold_pct: int,
) -> pa.RecordBatch:
    starts = run_starts(doc_ids)
    doc_indices = np.arange(len(starts)).repeat(run_lengths(starts, len(doc_ids)))
    size = np.add.reduceat(weights, starts)
    shared = np.add.reduceat(weights * (list_lengths > 1), starts)
    in_profile = (list_lengths > 1) & (100 * shared >= threshold_pct * size)[
        doc_indices
    ]

    # Prefix filter: the overlap of two documents is at most the suffix weight from their first shared list. For a
    # threshold t, it must be at least t times the size of either, and 2t / (1 + t) times the size of the smaller.
    suffix_weights = np.cumsum(size)[doc_indices] - np.cumsum(weights) + weights
    in_prefix = in_profile & (100 * suffix_weights >= threshold_pct * size[doc_indices])
    in_core = in_profile & (
        (100 + threshold_pct) * suffix_weights >= 2 * threshold_pct * size[doc_indices]
    )

    lists = to_list_array(doc_indices[in_profile], len(starts), list_ids[in_profile])
    profile_list_ids = list_ids[in_profile]
    digest_salts = np.where(shared < size, mix64(doc_ids[starts]), 0)
    digests = [
        (
            xxh3_128_digest(profile_list_ids[start:end].tobytes() + salt.tobytes())
            if end > start
            else None
        )
        for (start, end), salt in zip(pairwise(lists.offsets.to_pylist()), digest_salts)
    ]
    columns = {
        "doc_id": doc_ids[starts],
        "size": size,
        "shared": shared,
        "set_digest": pa.array(digests, pa.binary()),
        "lists": lists,
        "weights": to_list_array(
            doc_indices[in_profile], len(starts), weights[in_profile]
        ),
        "prefix": np.bincount(doc_indices[in_prefix], minlength=len(starts)),
        "core": np.bincount(doc_indices[in_core], minlength=len(starts)),
    }
    return pa.record_batch(columns)
