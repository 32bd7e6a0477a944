"""Tests that bundling correlated features reduces work without changing the histograms."""

import numpy as np
import pytest

from shelfcast.models import trees
from shelfcast.models.bundles import bundle_features, select_bundles
from shelfcast.settings import ForestSettings

ROWS = 50_000


@pytest.fixture(scope="module")
def bins() -> np.ndarray:
    """Binned features: four derived from the day, two independent, and two derived from the store."""
    rng = np.random.default_rng(1)
    day = np.sort(rng.integers(360, size=ROWS))
    store = rng.integers(30, size=ROWS)
    independent_features = rng.integers(100, size=(2, ROWS))
    return np.array(
        [
            day // 30,
            day // 90,
            day // 7,
            day % 7,
            *independent_features,
            store,
            store % 4,
        ],
        np.uint8,
    )


def test_correlated_features_are_bundled_unless_row_count_is_small(bins):
    bundles = bundle_features(bins)
    slots = set(range(len(bins)))
    selected_bundles, unbundled_slots = select_bundles(bundles, slots, ROWS)
    assert (
        sorted(sorted(bundle.bins) for bundle in selected_bundles),
        unbundled_slots,
    ) == ([[0, 1, 2, 3], [6, 7]], {4, 5})
    assert select_bundles(bundles, slots, 20) == ([], slots)


@pytest.mark.parametrize(
    "split_slots", [(0, 4, 5, 3, 4, 2), (4, 6, 0, 7), (0, 0, 0), ()]
)
def test_histograms_match_naive_per_node_sums(bins, split_slots):
    rng = np.random.default_rng(2)
    bin_counts = bins.max(axis=1).astype(int) + 1
    nodes, node_indices = [], np.zeros(ROWS, int)
    for depth, slot in enumerate(split_slots):
        goes_left = (
            np.arange(bin_counts[slot]) < bin_counts[slot] // 2
            if slot < 6
            else np.arange(bin_counts[slot]) % 3 == 1
        )
        for _ in range(2**depth):
            nodes.append(
                trees.Node(
                    slot=slot, goes_left=goes_left.tobytes(), left=2 * len(nodes) + 1
                )
            )
        node_indices = 2 * node_indices + ~goes_left[bins[slot]]
    forest_state = trees._ForestState(
        ForestSettings(),
        bin_counts,
        6,
        [nodes + [trees.Node()] * (len(nodes) + 1)],
        [len(nodes)],
    )
    sample_weights = rng.poisson(size=ROWS).astype(np.uint8)
    targets = rng.integers(50, size=ROWS).astype(float)

    slots, offsets, size = forest_state.candidates(0)
    expected = np.zeros(size, complex)
    for slot, offset in zip(slots[node_indices].T, offsets[node_indices].T):
        row_stats = (
            (sample_weights > 0) * trees.ROW_COUNT_SCALE
            + sample_weights
            + 1j * sample_weights * targets
        )
        np.add.at(expected, offset + bins[slot, np.arange(ROWS)], row_stats)
    actual = trees._build_histograms(
        forest_state, 0, sample_weights, targets, list(bins), bundle_features(bins)
    )
    np.testing.assert_array_equal(actual, expected)
