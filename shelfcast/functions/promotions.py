"""Column expressions for promotion flags and promotion timing features."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, try_element_at, when

from shelfcast.functions.money import apply_discount
from shelfcast.schemas import NO_PROMOTION_ID, NO_PROMOTION_NAME, PROMOTION_COLUMNS

WITH_PROMOTION = "With Promotion"
WITHOUT_PROMOTION = "No Promotion"

PROMOTION_FEATURES = [
    "promo_days_since_start",
    "promo_days_until_end",
    "is_promo_start_day",
    "is_promo_end_day",
]


def has_promo() -> Column:
    """Return true if the row references an actual promotion, even if its date is outside the promotion period."""
    return col("promotion_id") != NO_PROMOTION_ID


def promo_status() -> Column:
    """Map the ``has_promo`` flag to a report label."""
    return when(col("has_promo"), WITH_PROMOTION).otherwise(WITHOUT_PROMOTION)


def is_within_promotion() -> Column:
    """Return true if the row's date is between its promotion's start and end dates, inclusive."""
    return col("date").between(col("promo_start_date"), col("promo_end_date"))


def promotion_features() -> dict[str, Column]:
    """Return promotion timing features. Day counts are 0 without a promotion and can be negative outside its period."""
    is_promoted = col("has_promo")
    days_since_start = datediff("date", "promo_start_date")
    days_until_end = datediff("promo_end_date", "date")
    return {
        "promo_days_since_start": when(is_promoted, days_since_start).otherwise(0),
        "promo_days_until_end": when(is_promoted, days_until_end).otherwise(0),
        "is_promo_start_day": is_promoted & (days_since_start == 0),
        "is_promo_end_day": is_promoted & (days_until_end == 0),
    }


def no_promotion_columns() -> dict[str, Column]:
    """Return the default promotion columns for a future date with regular pricing."""
    return {
        "promotion_id": lit(NO_PROMOTION_ID),
        "promotion_name": lit(NO_PROMOTION_NAME),
        "discount_percent": lit(0.0),
        "demand_boost": lit(0.0),
        "promo_start_date": col("date"),
        "promo_end_date": col("date"),
        "has_promo": lit(False),
        "net_unit_price": col("unit_price"),
    }


def planned_promotion_columns() -> dict[str, Column]:
    """Look up a future date's promotion columns in the ``planned_promotions`` map, defaulting to no promotion."""
    planned = try_element_at("planned_promotions", "date")
    defaults = no_promotion_columns()
    return {
        **{
            name: coalesce(planned[name], defaults[name])
            for name in ["promotion_id", *PROMOTION_COLUMNS]
        },
        "has_promo": planned.isNotNull(),
        "net_unit_price": coalesce(
            apply_discount(col("unit_price"), planned["discount_percent"]), "unit_price"
        ),
    }
