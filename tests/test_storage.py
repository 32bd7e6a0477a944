"""Tests for stored tables, scratch storage and input readers."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.errors import ConfigurationError, MissingInputError
from shelfcast.schemas import STORES
from shelfcast.session import create_small_dataframe
from shelfcast.sources import tables
from shelfcast.sources.folders import Location, materialize, get_shared_folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import AppendedTable, StoredTable
from tests import made_up
from tests.comparing import to_sorted_tuples


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path)) / "table"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "k string, v int")


def refuse(_):
    raise ValueError("made-up failure")


def test_table_is_incomplete_after_failed_validation(folder, pairs):
    table = StoredTable(folder)
    with pytest.raises(ValueError):
        table.replace(pairs(("b", 2)), refuse)
    assert not table.is_complete()
    with pytest.raises(MissingInputError):
        table.read()


def test_failed_replace_preserves_previous_table_for_all_readers(spark, folder, pairs):
    table = StoredTable(folder)
    table.replace(pairs(("a", 1)))
    with pytest.raises(ValueError):
        table.replace(pairs(("b", 2)), refuse)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(1).selectExpr("string(raise_error('made-up failure')) AS k")
        )
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(spark.read.parquet(folder.path))
        == [("a", 1)]
    )
    assert folder.parent.names() == ["table"]


def test_interrupted_swap_keeps_validated_staging_table_active(spark, folder, pairs):
    table = StoredTable(folder, ["k"])
    table.replace(pairs(("a", 1)))
    with pytest.raises(ValueError):
        table.replace(
            pairs(("b", 2)),
            attach=lambda target: target.path == folder.path and refuse(target),
        )
    table.upsert(pairs(("c", 3)))
    assert to_sorted_tuples(table.read()) == [("b", 2), ("c", 3)]
    table.compact()
    assert to_sorted_tuples(spark.read.parquet(folder.path)) == [("b", 2), ("c", 3)]


def test_compaction_merges_changes_and_preserves_ledger_and_watermarks(
    spark, folder, pairs
):
    table = StoredTable(folder, ["k"])
    initial_df = pairs(("a", 1), ("b", 1))
    table.replace(
        initial_df.select("k"),
        marks={"x": 5, "y": 5},
        attach=table.attach_ledger(initial_df),
    )
    table.upsert(pairs(("b", 2), ("c", 2)), {"x": 4, "y": 10, "z": None})
    table.compact()
    assert not (folder / tables.CHANGES_FOLDER).exists()
    assert to_sorted_tuples(spark.read.parquet(folder.path)) == [("a",), ("b",), ("c",)]
    assert to_sorted_tuples(table.read_ledger()) == [("a", 1), ("b", 2), ("c", 2)]
    assert table.marks() == {"x": 5, "y": 10}


def test_latest_upsert_wins_and_replace_discards_upserts(folder, pairs):
    table = StoredTable(folder, ["k"])
    for rows in ([("a", 9), ("b", 9)], [("b", 2), ("c", 2)], [("c", 1)]):
        table.upsert(pairs(*rows))
    assert to_sorted_tuples(table.read()) == [("a", 9), ("b", 2), ("c", 1)]
    assert to_sorted_tuples(
        table.read(matching=pairs(("b", 0), ("z", 0)).select("k"))
    ) == [("b", 2)]
    table.replace(pairs(("z", 0)))
    assert to_sorted_tuples(table.read()) == [("z", 0)]


def test_precedence_columns_override_upsert_order(folder, pairs):
    table = StoredTable(folder, ["k"], precedence=["v"])
    table.upsert(pairs(("a", 5), ("b", 5)))
    table.upsert(pairs(("a", 4), ("b", 6)))
    assert to_sorted_tuples(table.read()) == [("a", 5), ("b", 6)]


def test_uncommitted_upsert_is_ignored(folder, pairs):
    table = StoredTable(folder, ["k"])
    table.replace(pairs(("a", 1)))
    pairs(("a", 2)).write.parquet((folder / tables.CHANGES_FOLDER / "1-1").path)
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(pairs(("b", 3)))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_merging_change_sets_preserves_rows_and_reduces_files_read(
    folder, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGE_SETS_PER_MERGE", 2)
    table = StoredTable(folder, ["k"])
    for i in range(6):
        table.upsert(pairs(("shared", i), (str(i), i)))
    assert to_sorted_tuples(table.read()) == [
        *((str(i), i) for i in range(6)),
        ("shared", 5),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "table",
        "1-4",
        "5-5",
    }


def test_append_is_idempotent_per_batch_id(folder, pairs):
    table = AppendedTable(folder)
    for batch_id in (0, 1, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert to_sorted_tuples(table.read(), "k", "v") == [("a", 0), ("a", 1)]


def test_materialize_writes_to_shared_folder(spark, pairs):
    [file] = materialize(pairs(("a", 1))).inputFiles()
    assert get_shared_folder(spark).path.removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "k8s://made-up", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session).path == "hdfs:///shared"
    with pytest.raises(ConfigurationError):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_input_columns_are_resolved_by_name(spark, tmp_path):
    stores_table = made_up.to_arrow_table(STORES, made_up.STORE_ROWS)
    reordered_table = stores_table.select(
        stores_table.column_names[::-1]
    ).append_column("extra", pa.array([1, 2, 3]))
    pq.write_table(reordered_table, tmp_path / "store_master.parquet")
    assert to_sorted_tuples(Inputs(spark, tmp_path).read(STORES)) == made_up.STORE_ROWS


def test_csv_files_in_same_folder_can_have_different_column_order(spark, tmp_path):
    files = {
        "north (1).csv": "store_id,store_name,store_type,demand_multiplier\nS1,One,Mall,1.5\n",
        "south+%20.csv": 'demand_multiplier,note,store_type,store_name,store_id\r\n2,x,Pier,"T\nwo",S2\r\n',
        "empty.csv": "",
    }
    (tmp_path / "store_master.csv").mkdir()
    for name, content in files.items():
        (tmp_path / "store_master.csv" / name).write_bytes(content.encode())
    assert to_sorted_tuples(Inputs(spark, tmp_path).read(STORES)) == [
        ("S1", "One", "Mall", 1.5),
        ("S2", "T\nwo", "Pier", 2.0),
    ]
