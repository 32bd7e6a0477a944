"""Build the feature table from the information available for each series at the start of each day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, row_number

from shelfcast.functions.dates import CALENDAR_FEATURES, calendar_features
from shelfcast.functions.history import HISTORY_FEATURES, HISTORY_ROWS, history_features
from shelfcast.functions.promotions import PROMOTION_FEATURES, promotion_features
from shelfcast.operators.series import series_window
from shelfcast.schemas import DATASET_COLUMNS

_INTERACTION_EXPRESSIONS = {
    "category_month": "concat(category, '_', month(date))",
    "store_type_category": "concat(store_type, '_', category)",
    "promo_category": "concat(IF(has_promo, 'promo', 'no_promo'), '_', category)",
}
INTERACTION_FEATURES = list(_INTERACTION_EXPRESSIONS)
FEATURE_COLUMNS = [
    *DATASET_COLUMNS,
    *CALENDAR_FEATURES,
    *PROMOTION_FEATURES,
    *HISTORY_FEATURES,
    *INTERACTION_FEATURES,
]


def get_known_future_features() -> dict[str, Column]:
    """Return the features that need no sales history: calendar, promotion timing and interactions."""
    interactions = {
        name: expr(expression) for name, expression in _INTERACTION_EXPRESSIONS.items()
    }
    return {**calendar_features(), **promotion_features(), **interactions}


def with_history_features(df: DataFrame) -> DataFrame:
    """Add lags and rolling statistics of ``qty``, and drop the warm-up rows that lack a full history.

    The window frame counts rows, not days, and excludes the current row to prevent target leakage.
    """
    window = series_window()
    history = collect_list(col("qty").cast("double")).over(
        window.rowsBetween(-HISTORY_ROWS, -1)
    )
    return (
        df.withColumns({"history": history, "row_no": row_number().over(window)})
        .where(col("row_no") > HISTORY_ROWS)
        .withColumns(history_features())
        .drop("history", "row_no")
    )


def get_extra_columns(df: DataFrame) -> list[str]:
    """Return the extra columns of a dataset or feature table that were passed through from the inputs."""
    return [
        name for name in df.columns if name not in (*FEATURE_COLUMNS, "received_at")
    ]


def compute_features(
    dataset: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Compute the feature table for a dataset with a single shuffle by series.

    If the rows lack their master data columns, ``enrich`` adds them after the shuffle, which keeps shuffled rows narrow.
    """
    features_df = enrich(with_history_features(dataset)).withColumns(
        get_known_future_features()
    )
    return features_df.select(*FEATURE_COLUMNS, *get_extra_columns(features_df))
