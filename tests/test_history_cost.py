"""Tests for the shuffle cost of loading the recent history used to initialize a forecast."""

from shelfcast.plans.forecasting.history import RecentHistory
from shelfcast.plans.workspace import Workspace
from tests.shuffling import write_long_history, measure_shuffle


def test_loading_recent_history_shuffles_sales_once(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_dir, sales_count = write_long_history(tmp_path)
    assert (
        sales_count
        <= measure_shuffle(
            spark, lambda: RecentHistory.load(Workspace(spark, input_dir))
        )[0]
        < 1.1 * sales_count
    )
