"""Synthetic input tables for the tests. All names, values and data quality issues are fictional."""

import random
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import (
    PRODUCTS,
    PRODUCT_LABELS,
    PROMOTIONS,
    SALES,
    STOCK,
    STORES,
    UPLOADS,
    InputTable,
)
from shelfcast.settings import ForestSettings, Settings

Tables = dict[InputTable, list[tuple]]

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# For tests that exercise the pipeline around the random forest rather than its accuracy.
SMALL_FOREST = Settings(forest=ForestSettings(trees=2, max_depth=6))

FIRST_DAY = date(2025, 11, 1)
LAST_DAY = date(2026, 12, 29)
WEEKEND_FACTOR, PROMOTION_FACTOR = 1.25, 1.4

PRODUCT_ROWS = [
    ("P1", "น้ำดื่ม 600ml", "Drinks", 10.0, 40),
    ("P2", ' Crisps, "extra" hot\\ ', "Snacks", 17.49, 20),
    ("P3", "Soap\r\ntwin\npack\r", "Home Care", 25.255, 8),
    ("P4", "น้ำดื่ม 600ml", "drinks ", 1.15, 90),
    ("P5", "Caf\u00e9", "Snacks", 99.0, 0),
    ("P6", "Cafe\u0301", "Snacks", 5.0, 12),
]
STORE_ROWS = [
    ("S1", "สาขากลาง", "Mall", 1.5),
    ("S2", 'Corner, "old"', "Street", 1.0),
    ("S3", "#3", "Street", 0.5),
]
PROMOTION_ROWS = [
    ("PROMO00", "No Promotion", 0.0, 0.0, "2025-01-01", "2027-12-31"),
    ("PROMO01", "Winter", 10.0, 0.4, "2025-12-20", "2026-01-08"),
    ("PROMO02", "Overlap", 12.5, 0.4, "2026-01-08", "2026-01-25"),
    ("PROMO03", "Free day", 100.0, 0.4, "2026-03-03", "2026-03-03"),
    ("PROMO04", "Summer", 20.0, 0.4, "2026-06-10", "2026-07-20"),
    ("PROMO05", "Only in the holdout", 15.0, 0.4, "2026-11-05", "2026-11-18"),
    ("PROMO06", "Planned", 10.0, 0.4, "2027-01-01", "2027-01-03"),
    ("PROMO07", "Planned, deeper", 20.0, 0.4, "2027-01-03", "2027-01-04"),
    ("PROMO08", "Planned, as deep", 20.0, 0.4, "2027-01-04", "2027-01-04"),
]
PRICES = {row[0]: row[3] for row in PRODUCT_ROWS}
DISCOUNTS = {row[0]: row[2] for row in PROMOTION_ROWS}


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def make_sale(
    day: date, store="S1", product="P1", promotion="PROMO00", qty=5, delay=1, off_by=0.0
) -> tuple:
    """Build a raw sales row received ``delay`` days after the sale, with ``off_by`` added to the correct revenue."""
    revenue = (
        round(
            qty
            * PRICES.get(product, 1.0)
            * (1 - DISCOUNTS.get(promotion, 0.0) / 100)
            * 100
        )
        / 100
    )
    received_at = datetime.combine(day + timedelta(days=delay), time(2))
    return (
        day.isoformat(),
        store,
        product,
        promotion,
        qty,
        revenue + off_by,
        received_at,
    )


def make_series_sales(
    store: str, product: str, base_demand: float, sales_days: list[date]
) -> list[tuple]:
    """Generate sales around ``base_demand``, with weekend and promotion uplift and a little noise."""
    rng = random.Random(store + product)
    rows = []
    for day in sales_days:
        promotion = max(
            row[0] for row in PROMOTION_ROWS if row[4] <= day.isoformat() <= row[5]
        )
        demand = base_demand * rng.uniform(0.95, 1.05)
        demand *= WEEKEND_FACTOR if day.weekday() >= 5 else 1
        demand *= PROMOTION_FACTOR if promotion != "PROMO00" else 1
        rows.append(make_sale(day, store, product, promotion, round(demand)))
    return rows


def make_clean_tables(sales: list[tuple]) -> Tables:
    """Build input tables from the given sales rows and valid master data."""
    return {
        SALES: list(sales),
        PRODUCTS: list(PRODUCT_ROWS),
        STORES: list(STORE_ROWS),
        PROMOTIONS: list(PROMOTION_ROWS),
        STOCK: [(LAST_DAY, "S1", "P1", 100)],
        PRODUCT_LABELS: [
            ("น้ำดื่ม 600ml", "Drinking water"),
            ("Caf\u00e9", "Coffee"),
            ("Nothing sold", "Unused"),
        ],
        UPLOADS: [],
    }


def make_dirty_tables() -> Tables:
    """Build 14 months of data for a small retail chain, covering every known data quality issue in the exports."""
    tables = make_clean_tables(_make_regular_sales() + _make_dirty_sales())
    tables[PRODUCTS] += [
        PRODUCT_ROWS[0],
        ("P1", "Broken twin", "Drinks", -1.0, 1),
        ("P7", "One version", "Snacks", 1.0, 1),
        ("P7", "Another version", "Snacks", 1.0, 1),
        *[("P8", "No price", "Snacks", nan, 1)] * 2,
        ("P9", "", "Snacks", 1.0, None),
        ("P10", "Free", "Snacks", 0.0, -1),
        ("P11", "Priceless", "Snacks", inf, 1),
        (None, "No id", "Snacks", 1.0, 1),
        ("", "Empty id", "Snacks", 1.0, 1),
    ]
    tables[STORES] += [
        STORE_ROWS[1],
        ("S4", "Shut", "Mall", 0.0),
        ("S5", "Unsized", "Pier", nan),
        (None,) * 4,
    ]
    tables[PROMOTIONS] += [
        PROMOTION_ROWS[1],
        ("PROMO90", "Bad date", 5.0, 0.1, "2026-02-30", "open"),
        ("PROMO91", "Ends first", 5.0, 0.1, "2026-05-02", "2026-05-01"),
        ("PROMO92", "Too deep", 100.1, -0.1, "2027-01-01", "2027-01-02"),
        ("PROMO93", "No discount", nan, 0.1, "2026-05-01", None),
    ]
    tables[STOCK] += [
        (LAST_DAY, "S1", "P1", 100),
        (LAST_DAY - timedelta(days=9), "S1", "P2", 70),
        (LAST_DAY, "S1", "P2", None),
        (None, "S1", "P3", 5000),
        (LAST_DAY - timedelta(days=3), "S1", "P4", 1400),
        (LAST_DAY - timedelta(days=5), "S2", "P1", -4),
        (LAST_DAY, "S2", "P2", 10),
        (None, "S2", "P2", 10),
        (LAST_DAY, "S2", "P5", 3),
        (LAST_DAY, "S3", "P1", 8),
        (LAST_DAY, "S3", "P2", 8),
        (LAST_DAY, "S3", "P3", 1),
        (LAST_DAY, "S3", "P404", 0),
        (LAST_DAY, "", "P1", 1),
        (LAST_DAY, "S1", None, 1),
    ]
    tables[UPLOADS] = _make_dirty_uploads()
    return tables


def _make_dirty_uploads() -> list[tuple]:
    uploaded_at = datetime(2026, 6, 1)
    backfills_and_corrections = [
        make_sale(day, "S2", qty=33)
        for day in days(date(2026, 4, 28), date(2026, 5, 2))
    ]
    products_csv = '\ufeffunit_price,product_id,product_name,category,base_demand\r\n"12,50",P20,"ชา ""เย็น""\n",,3\r\n\r\n'
    return [
        make_sales_upload(
            1,
            uploaded_at,
            backfills_and_corrections,
            "too,short\n5/5/2026,,P1,PROMO00,five,1e3",
        ),
        make_sales_upload(
            2,
            uploaded_at,
            [*backfills_and_corrections, make_sale(date(2026, 8, 1), qty=1)],
        ),
        (3, "products.csv", "products", uploaded_at, products_csv),
        (
            4,
            "stores.csv",
            "stores",
            uploaded_at,
            "store_id, store_name,STORE_TYPE,demand_multiplier\nS9,New,Mall,1.0",
        ),
        (5, "empty.csv", "promotions", uploaded_at, ""),
        (6, "returns.csv", "returns", uploaded_at, "qty\n1"),
    ]


def _make_regular_sales() -> list[tuple]:
    period = days(FIRST_DAY, LAST_DAY)
    return [
        *make_series_sales("S1", "P1", 60, period),
        *make_series_sales("S1", "P2", 30, period),
        *make_series_sales("S1", "P3", 12, period),
        *make_series_sales("S1", "P4", 135, period),
        *make_series_sales(
            "S2", "P1", 40, [day for day in period if day.day % 9 and day.month != 4]
        ),
        *make_series_sales("S2", "P2", 20, period),
        *make_series_sales("S2", "P4", 90, period),
        *make_series_sales("S2", "P5", 0, period),
        *make_series_sales("S3", "P1", 20, period[:200]),
        *make_series_sales("S3", "P2", 10, period[-29:]),
        *make_series_sales("S3", "P3", 4, period[-33:]),
        *make_series_sales("S3", "P6", 25, period[-70:]),
    ]


def _make_dirty_sales() -> list[tuple]:
    day = date(2026, 5, 5)
    valid_sale = make_sale(day, delay=3)
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "20260505",
        "5/5/2026",
        "2026-5-5",
        "2026-05-5 ",
        "2026-05-05\n",
        "0000-01-01",
    ]
    return [
        *[valid_sale] * 3,
        make_sale(day, qty=4, delay=3),
        make_sale(day, product="P2", qty=7, delay=3),
        make_sale(day, product="P2", qty=7, delay=3, off_by=0.01),
        make_sale(day, product="P2", qty=900, delay=9, off_by=0.02),
        make_sale(day, product="P3", qty=0, delay=3),
        make_sale(day, product="P3", promotion="PROMO04", qty=0, delay=3),
        make_sale(day, product="P4", promotion="PROMO01", qty=140, delay=3),
        make_sale(date(2026, 4, 15), store="S2", qty=41, delay=257),
        make_sale(date(2026, 9, 8), product="P3", qty=50, delay=3),
        make_sale(date(2026, 10, 1), store="S2", product="P2", qty=23, delay=88),
        *((raw_date, *valid_sale[1:]) for raw_date in invalid_dates),
        *(make_sale(day, store=store) for store in (None, "", "s1", "S1 ", "S4", "S5")),
        *(
            make_sale(day, product=product)
            for product in (None, "", "P404", "P7", "P8", "P10", "P11")
        ),
        *(
            make_sale(day, promotion=promotion)
            for promotion in (None, "promo00", "PROMO90", "PROMO91")
        ),
        *(
            (*valid_sale[:4], qty, revenue, valid_sale[6])
            for qty, revenue in [(None, 1.0), (1, None), (1, nan), (1, inf)]
        ),
        make_sale(day, qty=-2, delay=30),
        make_sale(day, qty=0, off_by=-0.01, delay=30),
    ]


def to_arrow_table(table: InputTable, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def to_dataframe(
    spark: SparkSession, table: InputTable, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def write_tables(input_dir: Path, tables: Tables) -> str:
    """Write each table as one Parquet file and return the input directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            to_arrow_table(table, rows), input_dir / f"{table.file_name}.parquet"
        )
    return str(input_dir)


def write_stream_file(input_dir: Path, table: InputTable, rows: list[tuple]) -> Path:
    """Atomically add a Parquet file to the streaming source directory of ``table``."""
    source_dir = input_dir / f"{table.file_name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), input_dir / "in_transit")
    return (input_dir / "in_transit").rename(
        source_dir / f"delivery-{len(list(source_dir.iterdir()))}.parquet"
    )


def make_sales_upload(
    file_id: int, uploaded_at: datetime, sales: list[tuple], extra_lines: str = ""
) -> tuple:
    """Build an upload record containing the given raw sales rows as CSV."""
    lines = [",".join(SALES.required), *(",".join(map(str, row[:6])) for row in sales)]
    return (
        file_id,
        f"sales_{file_id}.csv",
        "sales",
        uploaded_at,
        "\n".join(lines) + "\n" + extra_lines,
    )
