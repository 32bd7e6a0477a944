"""Bundling of correlated features, such as month and quarter, into a single joint histogram.

Each row is added once to the histogram of bin combinations, from which each feature's histogram is derived exactly.
Bundling affects only the training time, never the resulting tree.
"""

from collections.abc import Set
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Keeps the joint histogram small enough to fit in the CPU cache.
MAX_BIN_COMBINATIONS = 1536
# Sample size for detecting correlated features. On smaller datasets, detection is not worth the overhead.
SAMPLE_ROWS = 16_384


class FeatureBundle(NamedTuple):
    """Each row's bin combination as one of ``size`` ``codes``. ``bins`` maps the codes back to each slot's bins."""

    codes: np.ndarray
    size: int
    bins: dict[int, np.ndarray]


def bundle_features(bins: np.ndarray) -> list[FeatureBundle]:
    """Build bundles of two or more feature slots from ``bins``, which has shape (slots, rows)."""
    stride = bins.shape[1] // SAMPLE_ROWS
    return (
        [
            _build_bundle(bins, slots)
            for slots in _group_correlated_features(bins[:, ::stride])
            if len(slots) > 1
        ]
        if stride
        else []
    )


def select_bundles(
    bundles: list[FeatureBundle], slots: Set[int], num_rows: int
) -> tuple[list[FeatureBundle], Set[int]]:
    """Return the bundles that save additions when aggregating ``num_rows`` rows by ``slots``, and the remaining slots."""
    selected = []
    for bundle in bundles:
        if (
            num_rows > bundle.size
            and num_rows
            + (num_covered := len(slots & bundle.bins.keys())) * bundle.size
            < num_covered * num_rows
        ):
            selected.append(bundle)
            slots = slots - bundle.bins.keys()
    return selected, slots


def _group_correlated_features(sample: np.ndarray) -> list[tuple[int, ...]]:
    """Greedily merge the pair of slot groups whose joint cardinality grows by the smallest factor."""
    codes, cardinalities = {}, {}

    def add_group(group: tuple[int, ...], values: np.ndarray) -> None:
        uniques, inverse = np.unique(values, return_inverse=True)
        codes[group], cardinalities[group] = inverse.astype(np.int32), len(uniques)

    def combine_codes(left: tuple[int, ...], right: tuple[int, ...]) -> np.ndarray:
        return codes[left] * cardinalities[right] + codes[right]

    @cache
    def joint_cardinality(left: tuple[int, ...], right: tuple[int, ...]) -> int:
        return np.count_nonzero(np.diff(np.sort(combine_codes(left, right)))) + 1

    for slot, values in enumerate(sample):
        add_group((slot,), values)
    while candidates := [
        pair
        for pair in combinations(codes, 2)
        if joint_cardinality(*pair) <= MAX_BIN_COMBINATIONS
    ]:
        left, right = min(
            candidates,
            key=lambda pair: joint_cardinality(*pair)
            / max(map(cardinalities.get, pair)),
        )
        add_group(left + right, combine_codes(left, right))
        del codes[left], codes[right]
    return list(codes)


def _build_bundle(bins: np.ndarray, slots: tuple[int, ...]) -> FeatureBundle:
    codes, size, bins_by_slot = np.zeros(bins.shape[1], np.intp), 1, {}
    for slot in slots:
        num_bins = int(bins[slot].max()) + 1
        codes = codes * num_bins + bins[slot]
        is_present = np.zeros(size * num_bins, bool)
        is_present[codes] = True
        prev_codes, slot_bins = np.divmod(np.flatnonzero(is_present), num_bins)
        bins_by_slot = {
            prev_slot: values[prev_codes] for prev_slot, values in bins_by_slot.items()
        } | {slot: slot_bins}
        codes = (is_present.cumsum() - 1).take(codes)
        size = len(slot_bins)
    return FeatureBundle(codes.astype(np.min_scalar_type(size - 1)), size, bins_by_slot)
