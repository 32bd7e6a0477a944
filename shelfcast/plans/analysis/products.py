"""Product ranking, assortment and shelf sizing reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import assortment
from shelfcast.plans.preparation.dataset import load_dataset
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import PRODUCT_LABELS


def top_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the 15 best-selling product names by units, with their English labels."""
    workspace = Workspace(spark, input_dir, output_dir)
    ranking = assortment.get_top_products(load_dataset(workspace))
    return assortment.with_english_names(ranking, workspace.inputs.read(PRODUCT_LABELS))


def top_products_per_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the top five products per store and month, with their share of the store's units."""
    return assortment.get_top_products_per_store(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def abc_classification(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify products as A, B or C by their share of units sold, to set stocking priorities."""
    return assortment.assign_abc_classes(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def approx_demand_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate typical and peak daily demand per store type and category, for sizing shelves."""
    return assortment.estimate_demand_quantiles(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )


def approx_active_assortment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products and series with sales per month, per year and overall."""
    return assortment.estimate_active_assortment(
        load_dataset(Workspace(spark, input_dir, output_dir))
    )
