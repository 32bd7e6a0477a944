"""Validation and deduplication of the product, store and promotion master data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, to_json

from shelfcast.functions.rules import rule_violation_conditions
from shelfcast.functions.values import (
    any_missing,
    any_of,
    first_matching_label,
    parse_date,
)
from shelfcast.operators.keys import (
    fits_broadcast,
    deduplicate_dropping_conflicts,
    union_all,
)
from shelfcast.schemas import PRODUCTS, PROMOTIONS, STORES, InputTable

USABLE = "usable"


@dataclass(frozen=True)
class Masters:
    """The three master tables, validated and deduplicated to one row per id."""

    products: DataFrame
    stores: DataFrame
    promotions: DataFrame
    is_catalogue_small: bool = False

    @classmethod
    def from_raw(
        cls, products: DataFrame, stores: DataFrame, promotions: DataFrame
    ) -> "Masters":
        """Keep the usable rows and parse promotion dates into ``promo_start_date`` and ``promo_end_date``."""
        promo_date_cols = {
            f"promo_{name}": parse_date(name) for name in PROMOTIONS.text_dates
        }
        return cls(
            products=get_usable_rows(products, PRODUCTS),
            stores=get_usable_rows(stores, STORES),
            promotions=get_usable_rows(promotions, PROMOTIONS)
            .withColumns(promo_date_cols)
            .drop(*PROMOTIONS.text_dates),
            is_catalogue_small=fits_broadcast(products),
        )

    def attach_to(self, sales: DataFrame) -> DataFrame:
        """Left-join the master tables to ``sales``. Their columns are null where an id has no usable row.

        The product catalogue grows with the business, so it is broadcast only if its measured size is small enough.
        Otherwise Spark shuffles and splits the skewed partitions. Because ids are unique, Spark also eliminates any
        join whose columns the caller never reads.
        """
        return (
            sales.join(
                broadcast(self.products) if self.is_catalogue_small else self.products,
                "product_id",
                "left",
            )
            .join(self.stores, "store_id", "left")
            .join(self.promotions, "promotion_id", "left")
        )


def _get_rejection_reason(table: InputTable) -> Column:
    """Return the first row-level check that a master row fails, or null if it passes them all."""
    return first_matching_label(
        {
            "missing_value": any_missing(table.columns),
            "bad_date": any_of(parse_date(name).isNull() for name in table.text_dates),
            "broken_rule": any_of(rule_violation_conditions(table).values()),
        }
    )


def get_usable_rows(master_df: DataFrame, table: InputTable) -> DataFrame:
    """Deduplicate the valid master rows, dropping ids whose valid rows conflict. Extra columns are not compared."""
    extra_cols = [
        f"`{name}`" for name in master_df.columns if name not in table.columns
    ]
    return deduplicate_dropping_conflicts(
        master_df.where(_get_rejection_reason(table).isNull()),
        table.key,
        ignoring=extra_cols,
    )


def classify_master_rows(master_df: DataFrame, table: InputTable) -> DataFrame:
    """Return each distinct master row with its ``status``, its number of ``copies`` and its values as JSON."""
    [id_column] = table.key
    usable_ids = get_usable_rows(master_df, table).select(
        id_column, lit(USABLE).alias("id_status")
    )
    distinct_rows = master_df.groupBy(*table.columns).agg(count("*").alias("copies"))
    return distinct_rows.join(usable_ids, id_column, "left").select(
        lit(table.label).alias("table_name"),
        col(id_column).alias("master_id"),
        coalesce(_get_rejection_reason(table), "id_status", lit("conflict")).alias(
            "status"
        ),
        "copies",
        to_json(struct(*table.columns)).alias("record"),
    )


def count_usable_masters(masters: Masters) -> DataFrame:
    """Count the usable products, categories, stores (overall and by type) and promotions."""

    def count_rows(measure: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(measure).alias("measure"),
            lit("all").alias("label"),
            count("*").alias("total"),
        )

    stores_by_type = masters.stores.groupBy(col("store_type").alias("label")).agg(
        count("*").alias("total")
    )
    return union_all(
        [
            count_rows("products", masters.products),
            count_rows("categories", masters.products.select("category").distinct()),
            count_rows("stores", masters.stores),
            stores_by_type.withColumn("measure", lit("stores_by_type")),
            count_rows("promotions", masters.promotions),
        ]
    )
