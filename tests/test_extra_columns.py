"""Tests for extra input columns, which are ignored by default and can optionally be kept and used as features."""

from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfcast.errors import ConfigurationError, DataQualityError
from shelfcast.plans.preparation.dataset import retail_dataset
from shelfcast.schemas import STORES, InputTable
from shelfcast.settings import Settings
from tests import made_up

KEEP_EXTRA_SETTINGS = Settings(keep_extra_columns=True)


def add_column(input_dir: str, table: InputTable, column_name: str, value_fn) -> None:
    path = Path(input_dir, f"{table.file_name}.parquet")
    arrow_table = pq.read_table(path)
    pq.write_table(
        arrow_table.append_column(
            column_name,
            pa.array(
                [value_fn(*entry) for entry in enumerate(arrow_table.to_pylist())]
            ),
        ),
        path,
    )


@pytest.fixture
def one_sale(tmp_path) -> str:
    return made_up.write_tables(
        tmp_path / "in",
        made_up.make_clean_tables([made_up.make_sale(date(2026, 5, 5))]),
    )


def test_missing_value_in_extra_column_raises_only_when_column_is_kept(spark, one_sale):
    add_column(one_sale, STORES, "region", lambda index, _: "north" * index)
    assert len(retail_dataset(spark, one_sale).columns) == 22
    with pytest.raises(DataQualityError, match="region is missing in 1 row"):
        retail_dataset(spark, one_sale, settings=KEEP_EXTRA_SETTINGS)


def test_extra_column_name_collision_raises(spark, one_sale):
    add_column(one_sale, STORES, "Category", lambda *_: "large")
    with pytest.raises(ConfigurationError, match="category"):
        retail_dataset(spark, one_sale, settings=KEEP_EXTRA_SETTINGS)
