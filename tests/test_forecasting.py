"""Tests for the recursive daily forecast against a pure Python reference implementation."""

import statistics
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from shelfcast.operators.forecasting import compute_daily_forecast, get_series_tails
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from tests import made_up
from tests.made_up import LAST_DAY

FORMULA = "lag_1 / 2 + lag_30 / 4 + rolling_median_7 / 8 + rolling_mean_14 / 7 - rolling_std_7 + day_of_week - 3"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(SERIES_DAY_KEY, ignore_index=True)


def reference_forecast(history: list[float], days: list[date]) -> list[float]:
    for day in days:
        prediction = (
            history[-1] / 2 + history[-30] / 4 + statistics.median(history[-7:]) / 8
        )
        prediction += (
            statistics.mean(history[-14:]) / 7
            - statistics.stdev(history[-7:])
            + day.weekday()
            - 3
        )
        history = [*history, round(max(prediction, 0) * 100) / 100]
    return history[-len(days) :]


def test_recursive_forecast_matches_reference_beyond_one_week(chain_dataset):
    def predict(df):
        return df.withColumn("prediction", expr(FORMULA))

    days = made_up.days(LAST_DAY + timedelta(days=1), LAST_DAY + timedelta(days=16))
    forecast_pdf = to_pandas(
        compute_daily_forecast(
            get_series_tails(chain_dataset), LAST_DAY, predict, len(days)
        )
    )
    histories = {
        key: list(qty)
        for key, qty in to_pandas(chain_dataset).groupby(SERIES_KEY)["qty"]
        if len(qty) >= 30
    }
    assert set(forecast_pdf.groupby(SERIES_KEY).groups) == set(histories)
    for key, series_pdf in forecast_pdf.groupby(SERIES_KEY):
        assert list(series_pdf.date) == days
        assert list(series_pdf.forecast_qty) == reference_forecast(histories[key], days)
