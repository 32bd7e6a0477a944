"""T-occurrence search within one inverted index block, using DivideSkip (Li, Lu and Lu) on weighted posting lists."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# Coefficient from the paper that balances the cost of merging a list against the cost of probing it.
PROBE_COST = 0.0085


class DocumentProfile(NamedTuple):
    """A document with ``size`` shingles, of which ``weights[i]`` map to the posting list ``lists[i]``."""

    group: int
    set_id: int
    size: int
    lists: list[int]
    weights: list[int]


class WeightedPostingList(NamedTuple):
    members: list[int]
    weight: int


class MergeSkip:
    """Heap-based merge of sorted posting lists that skips documents that cannot reach ``threshold``."""

    def __init__(self, lists: list[WeightedPostingList], threshold: int):
        self._lists, self._threshold = lists, threshold
        self._heap = [
            (postings[0], list_index) for list_index, (postings, _) in enumerate(lists)
        ]
        heapify(self._heap)

    def first_from(self, lower_bound: int) -> tuple[int, int] | None:
        """Return the first document index >= ``lower_bound`` whose total weight meets the threshold, and that weight."""
        heap, lists = self._heap, self._lists
        while heap and heap[0][0] < lower_bound:
            self._resume([heappop(heap)[1]], lower_bound)
        while heap:
            doc_index, popped, weight = heap[0][0], [], 0
            while heap and (
                heap[0][0] == doc_index
                or weight + lists[heap[0][1]].weight < self._threshold
            ):
                popped.append(heappop(heap)[1])
                weight += lists[popped[-1]].weight
            if weight >= self._threshold:
                self._resume(popped, doc_index + 1)
                return doc_index, weight
            if heap:
                self._resume(popped, heap[0][0])
        return None

    def _resume(self, list_indices: list[int], lower_bound: int) -> None:
        for list_index in list_indices:
            postings = self._lists[list_index].members
            if postings[-1] >= lower_bound:
                heappush(
                    self._heap,
                    (postings[bisect_left(postings, lower_bound)], list_index),
                )


class InvertedIndex:
    """Inverted index over documents sorted by group, so that a search can skip the rest of a group."""

    def __init__(self, documents: Iterable[DocumentProfile], percent: int):
        self._documents = sorted(documents)
        self._percent = percent
        self._groups = [document.group for document in self._documents]
        self._members = defaultdict(list)
        for doc_index, document in enumerate(self._documents):
            for list_id in document.lists:
                self._members[list_id].append(doc_index)

    def similar_to(
        self, query: DocumentProfile
    ) -> Iterator[tuple[DocumentProfile, int]]:
        """Yield at most one ``(document, overlap)`` per group that meets the Jaccard threshold, skipping the query's group."""
        indexed_lists = (
            pair for pair in zip(query.lists, query.weights) if pair[0] in self._members
        )
        short_lists = sorted(
            (
                WeightedPostingList(self._members[list_id], weight)
                for list_id, weight in indexed_lists
            ),
            key=lambda x: len(x[0]),
        )
        if not short_lists:
            return
        threshold = -(-self._percent * query.size // 100)
        long_lists, long_weight = [], 0
        max_long_weight = threshold / (
            PROBE_COST * math.log2(len(short_lists[-1].members)) + 1
        )
        while short_lists and long_weight + short_lists[-1].weight < max_long_weight:
            long_lists.append(short_lists.pop())
            long_weight += long_lists[-1].weight

        merger = MergeSkip(short_lists, threshold - long_weight)
        lower_bound = 0
        while hit := merger.first_from(lower_bound):
            doc_index, overlap = hit
            candidate = self._documents[doc_index]
            lower_bound = doc_index + 1
            if candidate.group != query.group:
                min_overlap = -(
                    -self._percent
                    * (query.size + candidate.size)
                    // (100 + self._percent)
                )
                overlap = _probe_long_lists(
                    long_lists, doc_index, overlap + long_weight, min_overlap
                )
                if overlap < min_overlap:
                    continue
                yield candidate, overlap
            lower_bound = bisect_right(self._groups, candidate.group)


def _probe_long_lists(
    long_lists: list[WeightedPostingList],
    doc_index: int,
    max_overlap: int,
    min_overlap: int,
) -> int:
    """Reduce ``max_overlap`` by the weight of each list missing ``doc_index``, stopping once below ``min_overlap``."""
    for postings, weight in reversed(long_lists):
        if max_overlap < min_overlap:
            break
        if (
            postings[-1] < doc_index
            or postings[bisect_left(postings, doc_index)] != doc_index
        ):
            max_overlap -= weight
    return max_overlap
