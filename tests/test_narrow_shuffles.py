"""Tests that name columns are joined after the shuffles, so their length does not affect shuffle size."""

import pytest

from shelfcast.plans.modeling.inputs import time_split
from tests.shuffling import write_long_history, measure_shuffle


@pytest.mark.parametrize("job", [time_split])
def test_long_store_name_is_not_shuffled_with_every_sale(spark, tmp_path, job):
    input_dir, sales_count = write_long_history(tmp_path, name_bytes=2000)
    assert measure_shuffle(spark, lambda: job(spark, input_dir))[1] < 150 * sales_count
