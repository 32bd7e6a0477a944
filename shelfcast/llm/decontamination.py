"""Detect benchmark passages in a corpus using winnowing (Schleimer, Wilkerson and Aiken).

The minimum k-gram hash in each window of ``span`` words is selected as a fingerprint. A passage of that length always
yields the same fingerprint at the same offset, so joining corpus and benchmark fingerprints has no false negatives.
Each fingerprint stores its context words, and matches are extended in both directions by comparing words, not hashes.

Both tables can be large. Only a fixed-size bit filter is broadcast. It prunes most corpus fingerprints before the
join, and the join removes its false positives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zip_with,
)

from shelfcast.llm.batches import add_text_columns, to_list_array
from shelfcast.llm.rows import (
    ROW_KEY,
    select_keyed_texts,
    group_overlapping_ranges,
    unique_column_name,
)
from shelfcast.llm.words import SPLIT_ON_PUNCTUATION, Words
from shelfcast.sources.folders import materialize

FILTER_WORDS = 1 << 20
FINGERPRINTS_SCHEMA = """
    n_words long,
    fingerprints array<struct<span: int, hash: long, position: long, before: array<string>, onward: array<string>>>
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Return the word overlap between each row of ``docs`` and the items in ``benchmark(item_id, text)``.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. A word is a hit if it is part of a
    match of ``window`` consecutive words of an item, or of an entire shorter item. The result has ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit``, the sorted ``item_ids``, the matched ``spans`` as zero-based, end-exclusive
    word offsets, and ``contaminated``, which is true if there are hits and they cover at least ``percent`` of the words.

    Null and empty texts in either table have no words. Each input row produces one output row, even if ``doc_id`` is
    null or duplicated. Duplicate items count once. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    items = benchmark.select("item_id", "text")
    item_fingerprints = materialize(
        add_text_columns(
            items,
            FINGERPRINTS_SCHEMA,
            lambda texts: _compute_fingerprints(
                texts, _winnowing_spans(window), window
            ),
        )
        .select(
            "item_id",
            least("n_words", lit(window)).alias("needed"),
            inline("fingerprints"),
        )
        .where(
            col("span")
            == array_max(
                F.filter(
                    lit(_winnowing_spans(window)), lambda span: span <= col("needed")
                )
            )
        )
        .drop("position")
        .distinct()
    )
    spans = [
        row.span for row in item_fingerprints.select("span").distinct().collect()
    ] or [window]
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints)
    )
    fingerprinted_docs = materialize(
        add_text_columns(
            select_keyed_texts(docs),
            FINGERPRINTS_SCHEMA,
            lambda texts: _compute_fingerprints(texts, spans, window, bit_filter),
        ).drop("text")
    )
    matches = _merge_match_ranges(
        _extend_matches(
            fingerprinted_docs.select(*ROW_KEY, inline("fingerprints")),
            item_fingerprints,
        )
    ).alias("found")
    joined = fingerprinted_docs.alias("doc").join(
        matches, [expr(f"doc.{key} <=> found.{key}") for key in ROW_KEY], "left"
    )
    n_hit = coalesce("n_hit", lit(0))
    return joined.select(
        *(f"doc.{key}" for key in ROW_KEY),
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    key_col = unique_column_name(docs, "contaminated")
    contaminated = find_contamination(docs, benchmark, window, percent).where(
        "contaminated"
    )
    contaminated_keys = materialize(
        contaminated.select(struct(*ROW_KEY).alias(key_col))
    )
    join_condition = col("doc_id").eqNullSafe(col(key_col)["doc_id"]) & (
        xxhash64("text") == col(key_col)["text_hash"]
    )
    return docs.join(contaminated_keys, join_condition, "left_anti")


def winnow(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes of the minimum-hash k-gram in each ``span``-word window (rightmost on ties)."""
    gram_size = (2 * span + 1) // 3
    hashes = words.gram_hashes(gram_size)
    n_windows = max(len(hashes) - span + 1, 0)
    min_hashes = hashes[:n_windows]
    offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, span - gram_size + 1):
        candidates = hashes[offset : offset + n_windows]
        offsets = np.maximum(offsets, (candidates <= min_hashes) * np.int32(offset))
        min_hashes = np.minimum(min_hashes, candidates)
    full_windows = np.flatnonzero(words.remaining[:n_windows] >= span)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[full_windows + offsets[full_windows]] = True
    indices = np.flatnonzero(is_selected)
    return indices, hashes[indices]


def _winnowing_spans(window: int) -> list[int]:
    """Return the span sizes to winnow with. Items shorter than ``window`` use the largest power of two that fits."""
    return [1 << power for power in range((window - 1).bit_length())] + [window]


def _compute_fingerprints(
    texts: pa.Array,
    spans: Sequence[int],
    window: int,
    bit_filter: Broadcast | None = None,
) -> dict:
    words = Words.split(texts, SPLIT_ON_PUNCTUATION)
    winnowed = [winnow(words, span) for span in spans]
    indices, hashes = np.hstack(winnowed)
    span_sizes = np.repeat(
        np.int32(spans), [len(span_indices) for span_indices, _ in winnowed]
    )
    order = np.argsort(indices, kind="stable")
    if bit_filter is not None:
        bits = hashes[order] % (64 * FILTER_WORDS)
        order = order[(bit_filter.value[bits >> 6] >> (bits & 63)) & 1 == 1]
    indices, row_indices = indices[order], words.owners[indices[order]]
    positions = indices - words.bounds[row_indices]
    left_context = _gather_context_words(
        words, indices - 1, np.minimum(positions, window - 1), step=-1
    )
    right_context = _gather_context_words(
        words, indices, np.minimum(words.remaining[indices], window), step=1
    )
    fingerprints = pa.StructArray.from_arrays(
        [span_sizes[order], hashes[order], positions, left_context, right_context],
        ["span", "hash", "position", "before", "onward"],
    )
    return {
        "n_words": words.counts,
        "fingerprints": to_list_array(row_indices, len(texts), fingerprints),
    }


def _gather_context_words(
    words: Words, starts: np.ndarray, counts: np.ndarray, step: int
) -> pa.ListArray:
    parent_indices = np.repeat(np.arange(len(starts)), counts)
    offsets = (
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices]
    )
    return to_list_array(
        parent_indices,
        len(starts),
        words.values.take(starts[parent_indices] + step * offsets),
    )


def _build_bit_filter(fingerprints: DataFrame) -> np.ndarray:
    bits = fingerprints.select(pmod("hash", lit(64 * FILTER_WORDS)).alias("bit"))
    bitmasks = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bit_filter = np.zeros(FILTER_WORDS, np.int64)
    bit_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bit_filter


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Extend fingerprint matches in both directions and return the word ranges that reach the required length."""

    def common_prefix_length(context_col: str) -> Column:
        is_equal = zip_with(
            f"doc.{context_col}",
            f"item.{context_col}",
            lambda doc_word, item_word: coalesce(doc_word == item_word, lit(False)),
        )
        return array_position(array_append(is_equal, False), False) - 1

    hits = doc_fingerprints.alias("doc").join(
        item_fingerprints.alias("item"), ["span", "hash"]
    )
    start = col("position") - common_prefix_length("before")
    end = col("position") + common_prefix_length("onward")
    return hits.where(end - start >= col("needed")).select(
        *ROW_KEY, "item_id", start.alias("start"), end.alias("end")
    )


def _merge_match_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping ranges per row key. Duplicate rows yield identical ranges, so deduplicate before aggregating."""
    overlap_groups = group_overlapping_ranges(ranges.distinct()).groupBy(
        *ROW_KEY, "stretch"
    )
    merged = overlap_groups.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        collect_set("item_id").alias("ids"),
    )
    return merged.groupBy(*ROW_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        array_sort(array_distinct(flatten(collect_list("ids")))).alias("item_ids"),
        array_sort(collect_list(struct("start", "end"))).alias("spans"),
    )
