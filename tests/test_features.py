"""Tests for invariants of the history features that must hold for any input data."""

from datetime import date, timedelta

from pyspark.sql.functions import col, when

from shelfcast.functions.history import HISTORY_FEATURES
from shelfcast.operators.features import compute_features
from shelfcast.operators.forecasting import build_next_day_features, get_series_tails
from shelfcast.plans.features.table import feature_table
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from tests import made_up
from tests.comparing import assert_same_rows, to_sorted_tuples


def test_qty_change_affects_only_next_30_rows_of_same_series(
    chain_dataset, chain_features
):
    day = date(2026, 2, 1)
    is_changed = (
        (col("date") == day) & (col("store_id") == "S1") & (col("product_id") == "P1")
    )
    changed_df = compute_features(
        chain_dataset.withColumn("qty", when(is_changed, 9999).otherwise(col("qty")))
    )
    columns = [*SERIES_DAY_KEY, *HISTORY_FEATURES]
    diff_df = changed_df.select(columns).exceptAll(chain_features.select(columns))
    assert to_sorted_tuples(diff_df, *SERIES_DAY_KEY) == [
        (day + timedelta(days=offset), "S1", "P1") for offset in range(1, 31)
    ]


def test_next_day_features_match_features_of_next_row(chain_dataset, chain_features):
    last_day_df = chain_features.where(col("date") == made_up.LAST_DAY).select(
        *SERIES_KEY, *HISTORY_FEATURES
    )
    next_day_df = build_next_day_features(
        get_series_tails(chain_dataset.where(col("date") < made_up.LAST_DAY))
    )
    assert_same_rows(
        next_day_df.join(last_day_df, SERIES_KEY, "left_semi").select(
            last_day_df.columns
        ),
        last_day_df,
    )


def test_feature_job_reads_stored_dataset_instead_of_input(spark, tmp_path):
    sales = [
        made_up.make_sale(day, qty=day.day)
        for day in made_up.days(date(2026, 5, 1), date(2026, 5, 31))
    ]
    feature_table(
        spark,
        made_up.write_tables(tmp_path / "in", made_up.make_clean_tables(sales)),
        tmp_path / "out",
    )
    features_df = feature_table(spark, tmp_path / "nowhere", tmp_path / "out")
    assert to_sorted_tuples(
        features_df, "date", "lag_1", "lag_30", "category_month"
    ) == [(date(2026, 5, 31), 30, 1, "Drinks_5")]
