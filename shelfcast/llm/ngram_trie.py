"""One shard of a trigram model: an Elias-Fano trie with quantised probabilities, in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets". For the trigram
``first middle last``, the trie is rooted at the middle word, because every backoff step still includes it::

    middle ─┬─ bigrams:  last                    P(last | middle)
            └─ contexts: first                   backoff weight of "first middle"
                           └─ trigrams: rank     P(last | first middle)

A trigram's last word is stored as its rank among the successors of the middle word, which takes fewer bits than an id.
Probabilities are stored as ratios to the last word's unigram probability, so scoring needs no full vocabulary table.
"""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from shelfcast.llm import elias_fano
from shelfcast.llm.ngram_counts import (
    ANY_WORD,
    COUNT,
    FIRST,
    LAST,
    MIDDLE,
    SUCCESSORS,
    LocalIds,
    CountTable,
    distinct_keys,
    pack_keys,
    batched_searchsorted,
    unpack_keys,
)

MAX_QUANTIZED_CODE = 255
# Log probabilities are fixed-point integers (millionths), so their sums do not depend on summation order.
UNITS_PER_LOG10 = 1_000_000


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * UNITS_PER_LOG10).astype(np.int64)


@dataclass(frozen=True)
class KneserNeySmoothing:
    """Interpolated Kneser-Ney: subtracts ``discount`` from each count and adds ``strength`` to the backoff mass."""

    discount: float = 0.9
    strength: float = 10.0

    def __post_init__(self):
        if not 0 < self.discount <= 1 or self.strength < 0:
            raise ValueError(
                "discount must lie in (0, 1] and strength must not be negative"
            )

    def backoff(self, totals: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context."""
        return (float(self.discount) * successors + self.strength) / (
            totals + float(self.strength)
        )

    def share(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the discounted probability of each n-gram before interpolation, given its context total."""
        return (counts - float(self.discount)) / (totals + float(self.strength))


def build_trie(
    trigrams: CountTable,
    bigrams: CountTable,
    totals: CountTable,
    unigram_probs: np.ndarray,
    smoothing: KneserNeySmoothing,
    backs_off: bool = True,
) -> dict[str, bytes]:
    """Build the encoded parts of a shard from its distinct n-grams and the corpus-wide ``totals`` of its contexts.

    ``unigram_probs`` holds the probability of each bigram's last word. If ``backs_off`` is false, another shard applies
    the backoff weights of these contexts, so they are divided out here to keep the two shards' scores additive.
    """
    local_ids = LocalIds.of(totals[FIRST], totals[MIDDLE], bigrams[LAST])
    root_total, root_backoff, context_keys, context_total, context_backoff = (
        _compute_backoff_weights(totals, local_ids, smoothing)
    )
    n_roots = len(root_total)

    bigram_keys, source_idx = distinct_keys(
        local_ids.pairs(bigrams[MIDDLE], bigrams[LAST])
    )
    root_idx = unpack_keys(bigram_keys)[0]
    bigram_ratio = (
        smoothing.share(bigrams[COUNT][source_idx], root_total[root_idx])
        / unigram_probs[source_idx]
        + root_backoff[root_idx]
    )
    del root_total

    middle = local_ids[trigrams[MIDDLE]]
    context_idx = batched_searchsorted(
        context_keys, pack_keys(middle, local_ids[trigrams[FIRST]])
    )
    bigram_idx = batched_searchsorted(
        bigram_keys, pack_keys(middle, local_ids[trigrams[LAST]])
    )
    trigram_ratio = (
        smoothing.share(trigrams[COUNT], context_total[context_idx])
        / unigram_probs[source_idx[bigram_idx]]
    )
    trigram_ratio += context_backoff[context_idx] * bigram_ratio[bigram_idx]
    if not backs_off:
        bigram_ratio /= root_backoff[root_idx]
        trigram_ratio /= root_backoff[middle] * context_backoff[context_idx]
        root_backoff = np.ones(n_roots)
        context_backoff = np.ones(len(context_keys))

    del context_total, source_idx
    successors = np.bincount(root_idx, minlength=n_roots)
    trigram_keys = pack_keys(
        context_idx, bigram_idx - (np.cumsum(successors) - successors)[middle]
    )
    del root_idx, successors, middle, context_idx, bigram_idx
    order = np.argsort(trigram_keys)
    trigram_keys = trigram_keys[order]
    trigram_ratio = trigram_ratio[order]
    del order
    return {
        "words": np.append(local_ids.short, local_ids.hashes).astype("<i8").tobytes(),
        **_quantise("roots", root_backoff),
        **_encode_level("bigrams", n_roots, bigram_keys, bigram_ratio),
        **_encode_level("contexts", n_roots, context_keys, context_backoff),
        **_encode_level("trigrams", len(context_keys), trigram_keys, trigram_ratio),
    }


def _compute_backoff_weights(
    totals: CountTable, local_ids: LocalIds, smoothing: KneserNeySmoothing
) -> tuple[np.ndarray, ...]:
    """Return root totals and backoff weights, then the sorted context keys with their totals and backoff weights."""
    keys, indices = distinct_keys(local_ids.pairs(totals[MIDDLE], totals[FIRST]))
    total = totals[COUNT][indices]
    backoff = smoothing.backoff(total, totals[SUCCESSORS][indices])
    del indices
    n_roots = unpack_keys(keys.max(initial=0))[0] + 1
    is_root = unpack_keys(keys)[1] == ANY_WORD
    middle = unpack_keys(keys[is_root])[0]
    root_total = np.zeros(n_roots)
    root_backoff = np.ones(n_roots)
    root_total[middle], root_backoff[middle] = total[is_root], backoff[is_root]
    return root_total, root_backoff, keys[~is_root], total[~is_root], backoff[~is_root]


def _encode_level(
    name: str, n_parents: int, keys: np.ndarray, values: np.ndarray
) -> dict[str, bytes]:
    """Encode one trie level.

    Labels increase only among siblings, so each sibling group is offset by the end of the previous one to make the
    whole sequence monotonic.
    """
    parent_idx, labels = unpack_keys(keys)
    child_counts = np.bincount(parent_idx, minlength=n_parents)
    pointers = np.append(0, np.cumsum(child_counts))
    deltas = np.diff(labels, prepend=0)
    first_child_idx = pointers[:-1][child_counts > 0]
    deltas[first_child_idx] = labels[first_child_idx] + 1
    del parent_idx, labels, child_counts, first_child_idx
    return {
        f"{name}.pointers": elias_fano.encode(pointers),
        f"{name}.labels": elias_fano.encode(np.append(0, np.cumsum(deltas))),
        **_quantise(name, values),
    }


def _quantise(name: str, values: np.ndarray) -> dict[str, bytes]:
    """Quantise each value to one byte on a uniform log scale, from the maximum (at least 1) down to the minimum."""
    log_units = to_log_units(values)
    max_units = log_units.max(initial=0)
    step = min((log_units.min(initial=max_units) - max_units) // MAX_QUANTIZED_CODE, -1)
    codes = np.rint((log_units - max_units) / step).astype(np.uint8)
    return {
        f"{name}.codes": codes.tobytes(),
        f"{name}.grid": np.array([max_units, step], "<i8").tobytes(),
    }


class _QuantisedValues:
    """Quantised log probabilities or backoff weights for the nodes of one trie level."""

    def __init__(self, parts: dict, name: str):
        self.codes = np.frombuffer(parts[f"{name}.codes"], np.uint8)
        self._top, self._step = np.frombuffer(parts[f"{name}.grid"], "<i8")

    def __getitem__(self, nodes: np.ndarray) -> np.ndarray:
        return self._top + self.codes[nodes].astype(np.int64) * self._step


class _TrieLevel:
    """One trie level, holding the children of every node in the parent level."""

    def __init__(self, parts: dict, name: str):
        self._pointers = elias_fano.EliasFano(parts[f"{name}.pointers"])
        self._labels = elias_fano.EliasFano(parts[f"{name}.labels"])
        self.values = _QuantisedValues(parts, name)

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each parent has a child with that label and, if so, its node index and sibling rank."""
        start = self._pointers[parents]
        end = self._pointers[parents + 1]
        targets = self._labels[start] + labels + 1
        positions = np.minimum(self._labels.successor(targets), end)
        return self._labels[positions] == targets, positions - 1, positions - 1 - start


class Trie:
    """A shard opened for scoring."""

    def __init__(self, parts: dict):
        words = np.frombuffer(parts["words"], "<i8")
        self._local = LocalIds(int(words[0]), words[1:])
        self._roots = _QuantisedValues(parts, "roots")
        self._bigrams = _TrieLevel(parts, "bigrams")
        self._contexts = _TrieLevel(parts, "contexts")
        self._trigrams = _TrieLevel(parts, "trigrams")

    def score(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return what the context adds to each last word's unigram log probability, scaled by ``UNITS_PER_LOG10``."""
        first = self._local[first]
        middle = self._local[middle]
        last = self._local[last]
        scores = np.zeros(len(last), np.int64)
        rows = np.flatnonzero(middle < len(self._roots.codes))
        first = first[rows]
        middle = middle[rows]
        last = last[rows]

        has_bigram, bigrams, ranks = self._bigrams.find(middle, last)
        scores[rows] += self._roots[middle]
        scores[rows[has_bigram]] = self._bigrams.values[bigrams[has_bigram]]

        has_context, contexts, _ = self._contexts.find(middle, first)
        scores[rows[has_context]] += self._contexts.values[contexts[has_context]]

        has_both = has_bigram & has_context
        has_trigram, trigrams, _ = self._trigrams.find(
            contexts[has_both], ranks[has_both]
        )
        scores[rows[has_both][has_trigram]] = self._trigrams.values[
            trigrams[has_trigram]
        ]
        return scores


def write_trie(uri: str, parts: dict[str, bytes]) -> None:
    """Write a shard as an Arrow file. The write is atomic, so failed or duplicate task attempts are safe."""
    file_system, path = FileSystem.from_uri(uri)
    table = pa.table({name: [content] for name, content in parts.items()})
    temp_path = f"{path}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    file_system.move(temp_path, path)


def open_trie(uri: str) -> Trie:
    """Memory-map a shard, or read it into memory if it is not on the local file system."""
    file_system, path = FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return Trie({name: batch[name][0].as_buffer() for name in batch.schema.names})
