"""N-gram count tables, in the format exchanged between the shards of a language model.

A table has one row per field and one column per record. ``ANY_WORD`` is a wildcard for aggregated positions::

    first  middle  last    a trigram and its count
    any    middle  last    a bigram and its continuation count (number of distinct preceding words)
    first  middle  any     a context total: the summed count of the context's trigrams, and its number of successors
    any    middle  any     the same total over the bigrams of a word

``SENDER`` identifies the source shard of a total when it must be distinguished from other shards.

Tables covering a whole shard are lists of per-field arrays, each downcast to the smallest dtype that fits.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import run_starts
from shelfcast.llm.vocabulary import RARE

FIRST, MIDDLE, LAST, SENDER, COUNT, SUCCESSORS = FIELDS = range(6)
# Rare words are counted by hash, so their placeholder id can be reused as the wildcard.
ANY_WORD = RARE
# Small ids sort by middle, first and last word, which compresses well. Odd multipliers preserve all bits of a hash.
SORT_KEY_MULTIPLIERS = ((1 << 21) + 1, (1 << 42) + 1, 1, 0x2545F4914F6CDD1D)
SEARCH_BATCH_SIZE = 1 << 17

CountField = np.ndarray | int
CountTable = np.ndarray | Sequence[np.ndarray]


def make_count_table(
    first: CountField,
    middle: CountField,
    last: CountField,
    count: CountField,
    successors: CountField = 0,
    sender: CountField = 0,
) -> CountTable:
    """Build a count table from zero-copy broadcast views of the given fields."""
    return np.broadcast_arrays(first, middle, last, sender, count, successors)


def merge_counts(*tables: CountTable) -> np.ndarray:
    """Merge tables, summing records that have the same words and sender."""
    return np.stack(_merge_and_downcast(*tables), dtype=np.int64)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Return a copy in the smallest signed integer dtype that fits."""
    return values.astype(
        np.min_scalar_type(
            min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
        )
    )


def _merge_and_downcast(*tables: CountTable) -> CountTable:
    def concat_field(field: int) -> np.ndarray:
        return np.concatenate([table[field] for table in tables], dtype=np.int64)

    keys = sum(
        concat_field(field) * multiplier
        for field, multiplier in enumerate(SORT_KEY_MULTIPLIERS)
    )
    order = np.argsort(keys)
    keys = keys[order]
    starts, duplicates = run_starts(keys), np.flatnonzero(keys[1:] == keys[:-1])
    del keys
    left, right = order[duplicates], order[duplicates + 1]
    if any(
        (values[left] != values[right]).any()
        for values in map(concat_field, range(COUNT))
    ):
        # Distinct records collided on the sort key, so fall back to the slower sort on all key fields.
        order = np.lexsort([concat_field(field) for field in range(COUNT)])
        starts = run_starts(*(concat_field(field)[order] for field in range(COUNT)))
    del duplicates, left, right
    sums = [
        _downcast(np.add.reduceat(concat_field(field)[order], starts))
        for field in (COUNT, SUCCESSORS)
    ]
    first_indices = order[starts]
    del order, starts
    return [
        *(_downcast(concat_field(field)[first_indices]) for field in range(COUNT)),
        *sums,
    ]


def accumulate_counts(chunks: Iterable[CountTable]) -> CountTable:
    """Sum counts incrementally, so memory scales with the number of distinct n-grams rather than occurrences."""
    buffered = [np.zeros((len(FIELDS), 0), np.int64)]
    for chunk in chunks:
        if len(buffered) > 1 and sum(len(table[COUNT]) for table in buffered) > 2 * len(
            buffered[0][COUNT]
        ):
            buffered = [_merge_and_downcast(*buffered)]
        buffered.append(list(map(_downcast, chunk)))
    return _merge_and_downcast(*buffered)


def where(table: CountTable, mask: np.ndarray) -> CountTable:
    return [values.compress(mask) for values in table]


def with_sender(table: CountTable, sender: int) -> CountTable:
    return make_count_table(
        table[FIRST],
        table[MIDDLE],
        table[LAST],
        table[COUNT],
        table[SUCCESSORS],
        sender,
    )


def bigram_continuation_counts(trigrams: CountTable) -> CountTable:
    """Count the distinct words preceding each bigram. ``trigrams`` must be deduplicated."""
    return _merge_and_downcast(
        make_count_table(ANY_WORD, trigrams[MIDDLE], trigrams[LAST], 1)
    )


def sum_by_context(*tables: CountTable) -> CountTable:
    """Compute the total for each context from distinct n-grams and the partial totals of any other n-grams."""
    successors = [
        np.where(table[LAST] == ANY_WORD, table[SUCCESSORS], 1) for table in tables
    ]
    return _merge_and_downcast(
        *(
            make_count_table(t[FIRST], t[MIDDLE], ANY_WORD, t[COUNT], s)
            for t, s in zip(tables, successors)
        )
    )


def lookup_context_totals(totals: CountTable, queries: CountTable) -> CountTable:
    """Look up the record in ``totals`` for the context of each record in ``queries``."""
    local_ids = LocalIds.of(totals[FIRST], totals[MIDDLE])
    keys, indices = distinct_keys(local_ids.pairs(totals[MIDDLE], totals[FIRST]))
    match_indices = indices[
        batched_searchsorted(keys, local_ids.pairs(queries[MIDDLE], queries[FIRST]))
    ]
    return [values[match_indices] for values in totals]


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and one input index for each, making fewer copies than ``np.unique``."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    keys = keys[starts]
    return keys, order[starts]


def batched_searchsorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Like ``np.searchsorted``, but look up the keys in sorted order for better cache locality."""
    order = np.argsort(keys)
    indices = np.empty_like(order)
    indices[order] = np.searchsorted(sorted_values, keys[order])
    return indices


@dataclass(frozen=True)
class LocalIds:
    """Compact word ids for one shard: ids below ``short`` are unchanged, and ``hashes`` follow in rank order."""

    short: int
    hashes: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray) -> "LocalIds":
        hashes = np.sort(
            np.concatenate([ids[ids < 0] for ids in columns], dtype=np.int64)
        )
        return cls(
            max(int(ids.max(initial=ANY_WORD)) for ids in columns) + 1,
            hashes[run_starts(hashes)],
        )

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        """Map word ids to local ids. Unknown words map to ``ANY_WORD``, which matches none of the shard's n-grams."""
        local_ids = np.where((ids >= 0) & (ids < self.short), ids, np.int64(ANY_WORD))
        if len(self.hashes):
            for start in range(0, len(ids), SEARCH_BATCH_SIZE):
                rare_indices = start + np.flatnonzero(
                    ids[start : start + SEARCH_BATCH_SIZE] < 0
                )
                ranks = batched_searchsorted(self.hashes, ids[rare_indices])
                local_ids[rare_indices] = np.where(
                    self.hashes.take(ranks, mode="clip") == ids[rare_indices],
                    self.short + ranks,
                    ANY_WORD,
                )
        return local_ids

    def pairs(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return pack_keys(self[parents], self[labels])


def pack_keys(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each pair of small integers into one 64-bit key. Keys sort by parent, then by label."""
    return (parents << 32) | labels


def unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys into parents and labels. The inverse of ``pack_keys``."""
    return keys >> 32, keys & 0xFFFFFFFF
