"""Validation rules for the raw tables, shared by data cleaning and the quality reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan

from shelfcast.functions.values import parse_date
from shelfcast.schemas import PRODUCTS, PROMOTIONS, SALES, STORES, InputTable

# Columns checked by each rule.
RULE_COLUMNS = {
    "negative_qty": ["qty"],
    "negative_revenue": ["revenue"],
    "non_positive_price": ["unit_price"],
    "negative_base_demand": ["base_demand"],
    "non_positive_multiplier": ["demand_multiplier"],
    "discount_out_of_range": ["discount_percent"],
    "negative_boost": ["demand_boost"],
    "start_after_end": ["start_date", "end_date"],
}


def rule_violation_conditions(table: InputTable) -> dict[str, Column]:
    """Map each rule of ``table`` to the condition under which a raw row violates it.

    Missing values and unparseable dates are not rule violations; they are separate error types.
    """
    if table is SALES:
        return {"negative_qty": col("qty") < 0, "negative_revenue": col("revenue") < 0}
    if table is PRODUCTS:
        return {
            "non_positive_price": col("unit_price") <= 0,
            "negative_base_demand": col("base_demand") < 0,
        }
    if table is STORES:
        return {"non_positive_multiplier": col("demand_multiplier") <= 0}
    if table is PROMOTIONS:
        discount = col("discount_percent")
        return {
            "discount_out_of_range": ~discount.between(0, 100) & ~isnan(discount),
            "negative_boost": col("demand_boost") < 0,
            "start_after_end": parse_date("start_date") > parse_date("end_date"),
        }
    return {}
