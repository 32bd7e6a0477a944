"""Tests for tree training optimizations, which must not change the resulting trees."""

import numpy as np
import pytest

from shelfcast.models import trees
from shelfcast.settings import ForestSettings
from tests.shuffling import measure_shuffle


@pytest.fixture
def grow(spark):
    """Return a function that trains trees on synthetic rows with five numeric features and one categorical feature."""

    def train(num_rows: int, settings: ForestSettings) -> list[list[trees.Node]]:
        feature_exprs = [
            f"double(pmod(xxhash64(id, {slot}), 9)) AS slot_{slot}" for slot in range(6)
        ]
        target_expr = "slot_0 * slot_1 + 3 * slot_2 + pmod(slot_5, 2) * 20 + pmod(id, 5) AS target"
        train_df = (
            spark.range(num_rows)
            .selectExpr("id", *feature_exprs)
            .selectExpr("xxhash64(id) AS lot", target_expr, "* EXCEPT (id)")
        )
        return trees.train_trees(
            train_df, num_rows, [[value + 0.5 for value in range(8)]] * 5, [9], settings
        )

    return train


def test_task_emits_one_histogram_set_for_all_batches(spark, grow, monkeypatch):
    num_rows = 3_000_000
    settings = ForestSettings(trees=3, max_depth=2)
    single_task_trees = []
    parallel_trees = grow(num_rows, settings)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert (
        measure_shuffle(
            spark, lambda: single_task_trees.extend(grow(num_rows, settings))
        )[0]
        == settings.trees * settings.max_depth
    )
    assert single_task_trees == parallel_trees


@pytest.mark.parametrize("rows, depth", [(20_000, 8), (20_000, 3), (25, 8), (1, 8)])
def test_histogram_subtraction_produces_identical_trees(grow, monkeypatch, rows, depth):
    settings = ForestSettings(trees=6, max_depth=depth)
    baseline_trees = grow(rows, settings)
    monkeypatch.setattr(trees, "LEAST_ROWS_TO_SUBTRACT", 1)
    assert grow(rows, settings) == baseline_trees


def test_histograms_are_aggregated_only_for_smaller_child():
    nodes = [
        trees.Node(100, slot=0, goes_left=b"\x01\x00", left=1),
        trees.Node(90),
        trees.Node(10),
    ]
    state = trees._ForestState(
        ForestSettings(), np.array([2, 3]), 2, [nodes], [1], subtracts=True, depth=1
    )
    assert state.summed(0) == ({1: {0: 0, 1: 2}}, 5)
