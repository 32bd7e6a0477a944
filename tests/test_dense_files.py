"""Tests that tables which grow with sales volume are stored compactly."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.mark.parametrize(
    "files",
    [
        "retail_dataset/part-*",
        "retail_dataset/_ledger/**/part-*",
        "feature_table/part-*",
    ],
)
def test_large_tables_are_compressed_with_zstandard(chain_output, files):
    footers = [pq.read_metadata(file) for file in Path(chain_output).glob(files)]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
