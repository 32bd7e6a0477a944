"""Tests that compare approximate and fitted results with exact brute-force references."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.errors import ConvergenceError
from shelfcast.models.factors import BASELINE_LABELS, fit_demand_factors
from shelfcast.operators.assortment import (
    estimate_active_assortment,
    estimate_demand_quantiles,
)
from shelfcast.plans.analysis.products import (
    approx_active_assortment,
    approx_demand_quantiles,
)
from shelfcast.plans.analysis.sales import demand_factors
from shelfcast.session import create_small_dataframe
from tests import made_up
from tests.comparing import run_sql_definition

SALES_DDL = (
    "date date, store_id string, product_id string, promotion_id string, qty bigint"
)


@pytest.fixture(scope="module")
def many_sales(spark):
    """Synthetic sales large enough that sketches and quantile summaries are no longer exact."""
    return spark.range(300_000).selectExpr(
        "date_add(DATE'2025-11-01', int(id % 120)) AS date",
        "string(id % 7) AS store_id",
        "string(pmod(hash(id), 40000)) AS product_id",
        "'Mall' AS store_type",
        "string(id % 2) AS category",
        "bigint(pow(pmod(hash(id, 1), 1000), 2) / 50) AS qty",
    )


def assert_quantiles_are_close(estimates, sales_pdf: pd.DataFrame):
    groups = dict(list(sales_pdf.groupby(["store_type", "category"])["qty"]))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        qty = groups[estimate.store_type, estimate.category]
        assert estimate.row_count == len(qty)
        for quantile, value in [
            (0.5, estimate.p50_qty),
            (0.9, estimate.p90_qty),
            (0.99, estimate.p99_qty),
        ]:
            rank_tolerance = 0.001 * len(qty) + 1
            assert (qty == value).any()
            assert (
                (qty < value).sum() - rank_tolerance
                <= quantile * len(qty)
                <= (qty <= value).sum() + rank_tolerance
            )


def assert_counts_are_close(estimates, sales_pdf: pd.DataFrame):
    keys_by_period = defaultdict(list)
    for row in sales_pdf[sales_pdf.qty > 0].itertuples():
        for period in (str(row.date)[:7], str(row.date)[:4], "all"):
            keys_by_period[period].append((row.store_id, row.product_id))
    assert {estimate.period for estimate in estimates} == set(keys_by_period)
    for estimate in estimates:
        series_keys = keys_by_period[estimate.period]
        assert estimate.row_count == len(series_keys)
        assert estimate.series_count == pytest.approx(len(set(series_keys)), rel=0.05)
        assert estimate.product_count == pytest.approx(
            len({product for _, product in series_keys}), rel=0.05
        )


def test_estimates_are_within_tolerance_on_dirty_data(spark, chain_dir):
    sales_pdf = run_sql_definition(chain_dir, "retail_dataset").to_pandas()
    assert_quantiles_are_close(
        approx_demand_quantiles(spark, chain_dir).collect(), sales_pdf
    )
    assert_counts_are_close(
        approx_active_assortment(spark, chain_dir).collect(), sales_pdf
    )


def test_estimates_are_within_tolerance_on_large_data(many_sales):
    sales_pdf = many_sales.toArrow().to_pandas()
    assert_quantiles_are_close(
        estimate_demand_quantiles(many_sales).collect(), sales_pdf
    )
    assert_counts_are_close(estimate_active_assortment(many_sales).collect(), sales_pdf)


def fit_reference_poisson(sales_pdf: pd.DataFrame) -> dict:
    """Fit the demand factor model as a Poisson regression on dense one-hot features, using Newton's method."""
    dates = pd.to_datetime(sales_pdf["date"])
    labels = pd.DataFrame(
        {
            "series": sales_pdf.store_id + "/" + sales_pdf.product_id,
            "month": dates.dt.month.astype(str),
            "day_type": np.where(dates.dt.weekday >= 5, "Weekend", "Weekday"),
            "promotion": sales_pdf.promotion_id,
        }
    )
    indicators = pd.get_dummies(labels, prefix_sep="=", dtype=float)
    design = indicators.to_numpy()
    qty = sales_pdf.qty.to_numpy()
    fitted = qty + 1.0
    for _ in range(20):
        weighted = design.T * fitted
        coefficients = np.linalg.lstsq(
            weighted @ design,
            weighted @ (np.log(fitted) + qty / fitted - 1),
            rcond=1e-13,
        )[0]
        fitted = np.exp(design @ coefficients)
    coefficients_by_label = {
        tuple(name.split("=")): value
        for name, value in zip(indicators.columns, coefficients)
    }
    return {
        (effect, label): np.exp(
            value - coefficients_by_label[effect, BASELINE_LABELS[effect]]
        )
        for (effect, label), value in coefficients_by_label.items()
        if effect != "series"
    }


def collect_factors(factors_df) -> dict:
    return {(row.effect, row.label): row.factor for row in factors_df.collect()}


def test_demand_factors_match_poisson_regression(spark, sample_dir, sample_output):
    expected = fit_reference_poisson(
        run_sql_definition(sample_dir, "retail_dataset").to_pandas()
    )
    assert collect_factors(
        demand_factors(spark, sample_dir, sample_output)
    ) == pytest.approx(expected, rel=1e-3, abs=1e-6)


def test_demand_factors_recover_known_effects(chain_dataset):
    adjusted_qty = when(col("promotion_id") == "PROMO03", 0).otherwise(col("qty"))
    factors_df = fit_demand_factors(chain_dataset.withColumn("qty", adjusted_qty))
    factors = collect_factors(factors_df)
    assert factors["day_type", "Weekend"] == pytest.approx(
        made_up.WEEKEND_FACTOR, rel=0.02
    )
    assert factors["promotion", "PROMO04"] == pytest.approx(
        made_up.PROMOTION_FACTOR, rel=0.02
    )
    assert factors["month", "8"] == pytest.approx(1, rel=0.02)
    assert factors["promotion", "PROMO03"] == 0
    assert factors_df.agg(F.sum("row_count")).first()[0] == 3 * chain_dataset.count()


def test_demand_factors_converge_when_each_series_spans_only_two_months(spark):
    rows = [
        (
            day,
            "S1",
            f"P{start_month}",
            "PROMO00",
            (10 + start_month) * day.month + day.day % 3,
        )
        for start_month in range(1, 12)
        for day in made_up.days(
            date(2026, start_month, 1), date(2026, start_month + 1, 5)
        )
    ]
    sales_df = create_small_dataframe(spark, rows, SALES_DDL)
    expected = fit_reference_poisson(sales_df.toArrow().to_pandas())
    assert collect_factors(fit_demand_factors(sales_df)) == pytest.approx(
        expected, rel=1e-3
    )


def test_demand_factors_handle_missing_baseline_label_and_empty_input(chain_dataset):
    factors = collect_factors(
        fit_demand_factors(chain_dataset.where("month(date) IN (2, 3)"))
    )
    assert factors["month", "3"] == factors["day_type", "Weekday"] == 1
    assert factors["month", "2"] == pytest.approx(1, rel=0.02)
    assert fit_demand_factors(chain_dataset.limit(0)).isEmpty()


def test_demand_factors_raise_when_fit_does_not_converge(chain_dataset, monkeypatch):
    monkeypatch.setattr("shelfcast.models.factors.PASSES_BEFORE_GIVING_UP", 1)
    with pytest.raises(ConvergenceError, match="modelled and actual units differ"):
        fit_demand_factors(chain_dataset)
