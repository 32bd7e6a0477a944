"""Tests for the shuffle cost and skew handling of building training rows from the sales feed."""

import pytest

from shelfcast.operators import cleaning
from shelfcast.plans.features.table import load_model_rows
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SALES
from shelfcast.sources.folders import materialize
from tests.comparing import assert_same_rows
from tests.shuffling import write_long_history, measure_shuffle


def test_deduplication_and_history_features_share_one_shuffle(spark, tmp_path):
    input_dir, sales_count = write_long_history(tmp_path)
    assert (
        sales_count
        <= measure_shuffle(spark, lambda: load_model_rows(Workspace(spark, input_dir)))[
            0
        ]
        < 1.2 * sales_count
    )


@pytest.mark.parametrize("most_rows, has_crowded", [(100, True), (10**6, False)])
def test_deduplication_matches_with_and_without_skewed_series(
    spark, chain_dir, monkeypatch, most_rows, has_crowded
):
    monkeypatch.setattr(cleaning, "CROWDED_SERIES_ROWS", most_rows)
    workspace = Workspace(spark, chain_dir)
    valid_df = materialize(
        cleaning.get_valid_sales(workspace.read(SALES), workspace.masters)
    )
    assert workspace.crowded.isEmpty() != has_crowded
    assert_same_rows(
        cleaning.deduplicate_by_series(valid_df.union(valid_df), workspace.crowded),
        cleaning.deduplicate_sales(valid_df),
    )
