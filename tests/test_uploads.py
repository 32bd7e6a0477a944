"""Tests for parsing manually uploaded CSV files. The files are synthetic, and some are intentionally malformed."""

import csv
import io
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
from hypothesis import settings
from shelfcast.plans.preparation.uploads import (
    check_required_columns,
    load_product_files,
    load_raw_tables,
    load_sales_files,
)
from shelfcast.schemas import PRODUCTS, RAW_TABLES, SALES, UPLOADS
from tests import made_up
from tests.comparing import to_sorted_tuples

HEADER = "date,store_id,product_id,promotion_id,qty,revenue"
RECORD = "2026-05-05,S1,P1,PROMO00,3,30.00"
TYPED_RECORD = (date(2026, 5, 5), "S1", "P1", "PROMO00", 3, 30.0)


def write_uploads(tmp_path, *files: tuple[str, str]) -> str:
    rows = [
        (file_id, "file.csv", table_name, datetime(2026, 6, 1), content)
        for file_id, (table_name, content) in enumerate(files)
    ]
    return made_up.write_tables(tmp_path, {UPLOADS: rows})


def parse_reference_records(content: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def test_file_layout_does_not_affect_parsed_rows(spark, tmp_path):
    layouts = [
        f"{HEADER}\n{RECORD}\n",
        f"\ufeff\r\n\n{HEADER}\r\n\r\n{RECORD}",
        '\ufeff"revenue",note,qty,promotion_id,product_id,store_id,date\n"30",",\n\n",3,PROMO00,P1,"S1",2026-05-05',
    ]
    loaded_df = load_sales_files(
        spark, write_uploads(tmp_path, *(("sales", content) for content in layouts))
    )
    assert to_sorted_tuples(loaded_df) == [
        (file_id, *TYPED_RECORD) for file_id in range(3)
    ]


def test_unparseable_values_become_null_and_ids_are_preserved(spark, tmp_path):
    content = f'{HEADER}\n05/05/2026, s1 ,"",,3.0,"1,250.00"\n'
    assert to_sorted_tuples(
        load_sales_files(spark, write_uploads(tmp_path, ("sales", content)))
    ) == [(0, None, " s1 ", *[None] * 4)]


def test_long_names_with_special_characters_are_preserved(spark, tmp_path):
    name = ' ชา "เย็น",\r\n\n\\ ' * 20_000
    content = (
        ",".join(PRODUCTS.required)
        + '\nP1,"'
        + name.replace('"', '""')
        + '",5" discs\\,12.5,-3'
    )
    loaded_df = load_product_files(
        spark, write_uploads(tmp_path, ("products", content))
    )
    assert to_sorted_tuples(loaded_df) == [(0, "P1", name, '5" discs\\', 12.5, -3)]


def test_all_files_are_reported_and_invalid_files_do_not_block_others(spark, tmp_path):
    input_dir = write_uploads(
        tmp_path / "in",
        ("sales", f'{HEADER}\n{RECORD}\n{RECORD}\n{RECORD},extra\n \n""\n'),
        ("sales", HEADER),
        ("sales", ""),
        ("sales", f"{HEADER.replace('qty', 'QTY').replace('date', ' date')}\n{RECORD}"),
        ("returns", f"{HEADER}\n{RECORD}"),
        ("sales", f'{HEADER}\n"never closed,S1\n{RECORD}'),
    )
    assert to_sorted_tuples(load_raw_tables(spark, input_dir, tmp_path / "out")) == [
        (0, "sales", "loaded", 2, 3),
        (1, "sales", "loaded", 0, 0),
        (2, "sales", "rejected", 0, 0),
        (3, "sales", "rejected", 0, 0),
        (4, "returns", "rejected", 0, 0),
        (5, "sales", "loaded", 1, 1),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/uploaded_sales"))
    ) == [(0, *TYPED_RECORD), (0, *TYPED_RECORD), (5, *TYPED_RECORD)]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/upload_quarantine")),
        "file_id",
        "record_no",
        "reason",
    ) == [
        *((0, record_no, "malformed_record") for record_no in (3, 4, 5)),
        (2, 0, "missing_columns"),
        (3, 0, "missing_columns"),
        (4, 0, "unknown_table"),
        (5, 1, "malformed_record"),
    ]
    missing_columns = to_sorted_tuples(
        check_required_columns(spark, input_dir), "file_id", "missing_column"
    )
    assert missing_columns == [
        *((2, name) for name in sorted(SALES.required)),
        (3, "date"),
        (3, "qty"),
    ]


def test_loaded_sample_files_match_python_csv_module(spark, sample_dir, tmp_path):
    tables_by_label = {table.label: table for table in RAW_TABLES}
    expected_report = []
    expected_ids = {label: Counter() for label in tables_by_label}
    for upload in pq.read_table(f"{sample_dir}/csv_uploads.parquet").to_pylist():
        table = tables_by_label[upload["table_name"]]
        header, *records = parse_reference_records(upload["content"]) or [[]]
        if set(table.required) <= set(header):
            valid_records = [
                dict(zip(header, record))
                for record in records
                if len(record) == len(header)
            ]
            expected_report.append(
                (
                    upload["file_id"],
                    table.label,
                    "loaded",
                    len(valid_records),
                    len(records) - len(valid_records),
                )
            )
            expected_ids[table.label].update(
                (upload["file_id"], record[table.key[-1]] or None)
                for record in valid_records
            )
        else:
            expected_report.append((upload["file_id"], table.label, "rejected", 0, 0))

    assert to_sorted_tuples(load_raw_tables(spark, sample_dir, tmp_path)) == sorted(
        expected_report
    )
    for label, table in tables_by_label.items():
        stored_df = spark.read.parquet(str(tmp_path / f"uploaded_{label}"))
        assert (
            Counter(to_sorted_tuples(stored_df, "file_id", table.key[-1]))
            == expected_ids[label]
        )
