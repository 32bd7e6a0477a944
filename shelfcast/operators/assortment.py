"""Assortment analysis: best sellers, ABC classification, active product counts and daily demand quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    date_format,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from shelfcast.functions.aggregates import sum_columns
from shelfcast.functions.dates import month_start
from shelfcast.functions.money import percent_share
from shelfcast.functions.values import first_matching_label
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import SERIES_KEY

# A product gets the first class whose threshold exceeds the cumulative unit share (%) of the products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEMAND_QUANTILES = {"p50_qty": 0.5, "p90_qty": 0.9, "p99_qty": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
# A sketch with 2^14 buckets has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def get_top_products(dataset: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` product names by units sold. Products that share a name are aggregated together."""
    order = [desc("qty"), asc("product_name")]
    top_df = (
        dataset.groupBy("product_name")
        .agg(*sum_columns("qty"))
        .orderBy(*order)
        .limit(n)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("qty_rank"),
        "product_name",
        "qty",
    )


def with_english_names(ranking_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``product_name_en`` to a small ranking. The large lookup table is filtered first to avoid shuffling it."""
    matched_labels_df = labels_df.join(ranking_df, "product_name", "left_semi")
    return ranking_df.join(matched_labels_df, "product_name", "left").select(
        "qty_rank", "product_name", "product_name_en", "qty"
    )


def get_top_products_per_store(dataset: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products for each store and month, with their share of its units.

    The store total is included as an extra row that ranks first. Spark also applies the rank limit before the
    shuffle, so even the largest store shuffles only a few rows from each partition.
    """
    store_month_key = ["store_id", "month_start"]
    totals_df = (
        dataset.withColumn("month_start", month_start())
        .groupingSets(
            [[*store_month_key, "product_id"], store_month_key],
            *store_month_key,
            "product_id",
        )
        .agg(*sum_columns("qty", "revenue"))
    )
    rank_window = Window.partitionBy(*store_month_key).orderBy(
        isnotnull("product_id"), desc("qty"), "product_id"
    )
    top_df = totals_df.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= n + 1
    )
    store_qty = F.max("qty").over(Window.partitionBy(*store_month_key))
    return top_df.select(
        *store_month_key,
        (col("place") - 1).alias("qty_rank"),
        "product_id",
        "qty",
        "revenue",
        percent_share(col("qty"), store_qty).alias("qty_share_percent"),
    ).where("qty_rank > 0")


def assign_abc_classes(dataset: DataFrame) -> DataFrame:
    """Return each product with its rank by units sold, cumulative share and ABC class."""
    products_df = dataset.groupBy("product_id", "category").agg(*sum_columns("qty"))
    ranked_df = with_running_totals(
        products_df,
        [desc("qty"), asc("product_id")],
        {"qty_rank": lit(1), "units": col("qty")},
    )
    class_conditions = {
        label: expr(f"(units - qty) * 100BD < units_overall * {threshold}BD")
        for label, threshold in ABC_THRESHOLDS.items()
    }
    return ranked_df.select(
        "product_id",
        "category",
        "qty",
        "qty_rank",
        percent_share(col("units"), col("units_overall")).alias(
            "cumulative_share_percent"
        ),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )


def estimate_demand_quantiles(dataset: DataFrame) -> DataFrame:
    """Compute approximate quantiles of daily units per store type and category, using bounded-size sketches."""
    quantiles = percentile_approx(
        "qty", list(DEMAND_QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary_df = dataset.groupBy("store_type", "category").agg(
        count("*").alias("row_count"), quantiles.alias("values")
    )
    quantile_columns = {
        name: get("values", index) for index, name in enumerate(DEMAND_QUANTILES)
    }
    return summary_df.withColumns(quantile_columns).drop("values")


def estimate_active_assortment(dataset: DataFrame) -> DataFrame:
    """Compute approximate distinct counts of products and series with sales, per month, per year and overall.

    HyperLogLog sketches are built once per month and then merged for the yearly and overall counts.
    """
    monthly_sketches_df = (
        dataset.where("qty > 0")
        .groupBy(month_start().alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("product_id"), HLL_LG_CONFIG_K).alias("products"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), HLL_LG_CONFIG_K).alias("series"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *sum_columns("row_count"),
            hll_sketch_estimate(hll_union_agg("products")).alias("product_count"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_count"),
        )
    )
