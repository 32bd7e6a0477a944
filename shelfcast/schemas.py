"""Input table schemas, and the keys and column groups shared between jobs."""

from dataclasses import dataclass

# A series is one product in one store.
SERIES_KEY = ["store_id", "product_id"]
SERIES_DAY_KEY = ["date", *SERIES_KEY]
SERIES_ORDER = [*SERIES_KEY, "date"]
SERIES_MONTH_KEY = ["_month", *SERIES_KEY]
# Sales are clustered by month so that date filters can skip other months using Parquet statistics.
STORAGE_ORDER = ["trunc(date, 'month')", *SERIES_ORDER]

# Deduplication order: for each series and day, keep the valid row that ranks highest by these columns.
SALES_PRECEDENCE = ["received_at", "qty", "revenue", "promotion_id"]

# Sentinel row in the promotion calendar for sales at the regular price.
NO_PROMOTION_ID = "PROMO00"
NO_PROMOTION_NAME = "No Promotion"


@dataclass(frozen=True, eq=False)
class InputTable:
    """Definition of an input table: its file name, primary key and column types."""

    label: str
    file_name: str
    key: list[str]
    columns: dict[str, str]
    text_dates: tuple[str, ...] = ()

    @property
    def required(self) -> dict[str, str]:
        """The columns that the source must supply. ``received_at`` is set on ingestion."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != "received_at"
        }

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


SALES = InputTable(
    label="sales",
    file_name="sales_transaction",
    key=SERIES_DAY_KEY,
    columns={
        "date": "string",
        "store_id": "string",
        "product_id": "string",
        "promotion_id": "string",
        "qty": "bigint",
        "revenue": "double",
        "received_at": "timestamp_ntz",
    },
    text_dates=("date",),
)
PRODUCTS = InputTable(
    label="products",
    file_name="product_master",
    key=["product_id"],
    columns={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_price": "double",
        "base_demand": "bigint",
    },
)
STORES = InputTable(
    label="stores",
    file_name="store_master",
    key=["store_id"],
    columns={
        "store_id": "string",
        "store_name": "string",
        "store_type": "string",
        "demand_multiplier": "double",
    },
)
PROMOTIONS = InputTable(
    label="promotions",
    file_name="promotion_master",
    key=["promotion_id"],
    columns={
        "promotion_id": "string",
        "promotion_name": "string",
        "discount_percent": "double",
        "demand_boost": "double",
        "start_date": "string",
        "end_date": "string",
    },
    text_dates=("start_date", "end_date"),
)
STOCK = InputTable(
    label="stock",
    file_name="current_inventory",
    key=SERIES_KEY,
    columns={
        "inventory_date": "date",
        "store_id": "string",
        "product_id": "string",
        "current_inventory_qty": "bigint",
    },
)
PRODUCT_LABELS = InputTable(
    label="product_labels",
    file_name="product_labels",
    key=["product_name"],
    columns={"product_name": "string", "product_name_en": "string"},
)
UPLOADS = InputTable(
    label="uploads",
    file_name="csv_uploads",
    key=["file_id"],
    columns={
        "file_id": "bigint",
        "file_name": "string",
        "table_name": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "string",
    },
)

MASTER_TABLES = (PRODUCTS, STORES, PROMOTIONS)
RAW_TABLES = (SALES, *MASTER_TABLES)

STORE_COLUMNS = ["store_name", "store_type", "demand_multiplier"]
PRODUCT_COLUMNS = ["product_name", "category", "unit_price", "base_demand"]
PROMOTION_COLUMNS = [
    "promotion_name",
    "discount_percent",
    "demand_boost",
    "promo_start_date",
    "promo_end_date",
]
PRICING_COLUMNS = ["has_promo", "net_unit_price", "expected_revenue", "revenue_diff"]
DATASET_COLUMNS = [
    *SALES.required,
    *PRODUCT_COLUMNS,
    *STORE_COLUMNS,
    *PROMOTION_COLUMNS,
    *PRICING_COLUMNS,
]
# Names reserved for intermediate columns in the feature and prediction jobs. Extra input columns cannot use them.
INTERNAL_COLUMNS = [
    *(
        "received_at",
        "start_date",
        "end_date",
        "sales_date",
        "reason",
        "contenders",
        "rival",
        "outcome",
    ),
    *(
        "history",
        "row_no",
        "first_change",
        "rows_back",
        "changed",
        "affected",
        "_month",
        "_word",
        "_bits",
    ),
    *("is_test", "model", "prediction", "absolute_error"),
]
