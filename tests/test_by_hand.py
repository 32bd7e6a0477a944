"""Tests that compare reports on small synthetic inputs with hand-calculated values."""

from datetime import date, timedelta
from math import log, nan, sqrt

import pytest

from shelfcast.jobs import JOBS
from shelfcast.operators.replenishment import plan_store_transfers
from shelfcast.operators.unusual_days import find_bulk_orders, find_zero_sales_runs
from shelfcast.schemas import PRODUCTS, PROMOTIONS, STOCK
from shelfcast.session import create_small_dataframe
from tests import made_up
from tests.comparing import to_sorted_tuples
from tests.made_up import LAST_DAY, make_sale

DAY = date(2026, 5, 5)


def days_before_last(days: int) -> date:
    return LAST_DAY - timedelta(days=days)


def approx_rows(*rows: tuple) -> list:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def make_job_runner(spark, tmp_path_factory, tables: made_up.Tables):
    input_dir = made_up.write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda job_name, *columns, where="true": to_sorted_tuples(
        JOBS[job_name](spark, input_dir).where(where), *columns
    )


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """Job runner over nine sales rows with data quality issues, a duplicate product and an invalid promotion."""
    tables = made_up.make_clean_tables(
        [
            *[make_sale(DAY)] * 3,
            make_sale(DAY, "S2", off_by=0.01),
            make_sale(DAY, "S2", "P6", off_by=-0.02),
            ("2026-02-30", *make_sale(DAY)[1:]),
            make_sale(date(2026, 5, 6), "s1"),
            make_sale(DAY, None, qty=-1),
            make_sale(DAY, product="P404", off_by=nan),
        ]
    )
    tables[PRODUCTS].append(made_up.PRODUCT_ROWS[0])
    tables[PROMOTIONS].append(("PROMO90", "", 100.5, 0.0, "2026-05-02", "2026-05-01"))
    return make_job_runner(spark, tmp_path_factory, tables)


@pytest.fixture(scope="module")
def new_year(spark, tmp_path_factory):
    """Job runner over nine valid sales rows. P1 costs 10, P5 99 and P6 5; PROMO01 is 10% off from 20 Dec to 8 Jan."""
    sales = [
        make_sale(date(2025, 1, 6), qty=4),
        make_sale(date(2025, 12, 1), qty=2),
        make_sale(date(2025, 12, 19), promotion="PROMO01", qty=1),
        make_sale(date(2025, 12, 28), qty=3),
        make_sale(date(2025, 12, 31), promotion="PROMO01", qty=10),
        make_sale(date(2026, 1, 2), qty=6),
        make_sale(date(2025, 1, 6), "S2", "P6", qty=0),
        make_sale(date(2026, 1, 2), "S2", "P6", qty=2),
        make_sale(date(2026, 1, 2), "S2", "P5", qty=2),
    ]
    return make_job_runner(spark, tmp_path_factory, made_up.make_clean_tables(sales))


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory):
    """Job runner over 122 days: S1 sells 10 of P1 daily (24 on the last day), S2 2 of P6 daily, S3 P1 on three days."""
    period = made_up.days(days_before_last(121), LAST_DAY)
    sales = [
        *(make_sale(day, qty=24 if day == LAST_DAY else 10) for day in period),
        *(make_sale(day, "S2", "P6", qty=2) for day in period),
        *(
            make_sale(days_before_last(days), "S3", qty=qty)
            for days, qty in [(31, 30), (7, 7), (1, 14)]
        ),
    ]
    stock = [(LAST_DAY, "S1", "P1", 100), (LAST_DAY, "S2", "P6", 30)]
    return make_job_runner(
        spark, tmp_path_factory, {**made_up.make_clean_tables(sales), STOCK: stock}
    )


def test_invalid_date_is_counted_and_excluded_from_date_range(faulty):
    assert faulty("check_dates") == [
        ("promotions", "end_date", 10, 0, date(2026, 1, 8), date(2027, 12, 31)),
        ("promotions", "start_date", 10, 0, date(2025, 1, 1), date(2027, 1, 4)),
        ("sales", "date", 9, 1, DAY, date(2026, 5, 6)),
    ]


def test_primary_key_check_counts_three_copies_as_two_duplicates(faulty):
    expected = [
        ("products", 7, 1, 1),
        ("promotions", 10, 0, 0),
        ("sales", 9, 1, 2),
        ("stores", 3, 0, 0),
    ]
    assert faulty("check_primary_keys") == expected


def test_foreign_key_check_lists_unknown_ids_verbatim_and_ignores_nulls(faulty):
    assert faulty("check_foreign_keys") == [
        ("product_id", "P404", 1),
        ("store_id", "s1", 1),
    ]


def test_null_nan_and_empty_string_count_as_missing(faulty):
    expected = [
        ("promotions", "promotion_name", 10, 1),
        ("sales", "revenue", 9, 1),
        ("sales", "store_id", 9, 1),
    ]
    assert faulty("check_missing_values", where="violations > 0") == expected


def test_business_rules_count_multiple_violations_per_row_and_ignore_nan(faulty):
    violations = faulty(
        "check_business_rules", "rule_name", "violations", where="violations > 0"
    )
    assert dict(violations) == {
        "discount_out_of_range": 1,
        "negative_qty": 1,
        "negative_revenue": 1,
        "start_after_end": 1,
    }


def test_join_cardinality_check_detects_fan_out_from_duplicate_product(faulty):
    assert faulty("check_join_cardinality") == [(9, 16, 7, 3, False)]


def test_revenue_reconciliation_tolerates_one_cent_but_not_two(faulty):
    assert faulty("revenue_reconciliation") == [
        ("S1", 3, 0, 0, 0.0, 0.0, True),
        ("S2", 2, 1, 1, 0.02, -0.01, False),
    ]


def test_validation_gate_reports_all_checks_and_flags_first_failure(faulty):
    report = faulty("validation_gate", "check_no", "violations", "stops_build")
    assert report == [
        (check_no, count, check_no == 2)
        for check_no, count in enumerate([0, 1, 3, 2, 3, 4, 7, 1], start=1)
    ]


def test_validation_findings_list_each_invalid_value(faulty):
    assert faulty("validation_findings", where="table_name = 'sales'") == [
        ("business_rules", "sales", ["qty"], None, -1.0, 1),
        ("business_rules", "sales", ["revenue"], None, -10.0, 1),
        ("dates", "sales", ["date"], ["2026-02-30"], None, 1),
        ("foreign_keys", "sales", ["product_id"], ["P404"], None, 1),
        ("foreign_keys", "sales", ["store_id"], ["s1"], None, 1),
        ("missing_values", "sales", ["revenue"], None, None, 1),
        ("missing_values", "sales", ["store_id"], None, None, 1),
        (
            "primary_keys",
            "sales",
            ["date", "store_id", "product_id"],
            ["2026-05-05", "S1", "P1"],
            None,
            3,
        ),
    ]


def test_quality_profile_before_and_after_cleaning(faulty):
    assert faulty("quality_profile") == [("clean", 2, 0, 0, 0), ("raw", 9, 2, 2, 2)]


def test_master_data_counts_exclude_duplicate_and_invalid_rows(faulty):
    assert faulty("master_data_counts") == [
        ("categories", "all", 4),
        ("products", "all", 6),
        ("promotions", "all", 9),
        ("stores", "all", 3),
        ("stores_by_type", "Mall", 1),
        ("stores_by_type", "Street", 2),
    ]


def test_categories_and_store_types_are_ranked_by_revenue(new_year):
    expected = approx_rows(
        ("Drinks", 249.0, 26, 24900 / 457, 1), ("Snacks", 208.0, 4, 20800 / 457, 2)
    )
    assert new_year("category_performance") == expected
    assert new_year("store_type_performance") == [
        ("Mall", 249.0, 26, 1),
        ("Street", 208.0, 4, 2),
    ]


def test_top_products_breaks_ties_by_code_point_and_keeps_unlabelled_products(new_year):
    expected = [
        (1, "น้ำดื่ม 600ml", "Drinking water", 26),
        (2, "Café", None, 2),
        (3, "Café", "Coffee", 2),
    ]
    assert new_year("top_products") == expected


def test_weekly_demand_does_not_split_week_at_year_boundary(new_year):
    assert new_year(
        "weekly_demand", where="store_id = 'S1' AND week_start > '2025-12-01'"
    ) == [
        ("S1", "P1", date(2025, 12, 15), 1, 1, 1, 9.0, None),
        ("S1", "P1", date(2025, 12, 22), 1, 0, 3, 30.0, 2),
        ("S1", "P1", date(2025, 12, 29), 2, 1, 16, 150.0, 13),
    ]


def test_demand_cube_aggregates_across_years_and_counts_distinct_products(new_year):
    assert new_year("demand_cube", where="rolled_up IN (13, 15)") == approx_rows(
        (13, None, None, 1, None, 5, 3, 14, 308.0, 2.8),
        (13, None, None, 4, None, 4, 1, 16, 149.0, 4.0),
        (15, None, None, None, None, 9, 3, 30, 457.0, 30 / 9),
    )


def test_year_over_year_growth_is_like_for_like_and_null_for_zero_baseline(new_year):
    assert new_year("year_over_year_growth") == [
        ("S1", date(2026, 1, 1), 1, 6, 60.0, 4, 40.0, 1.5, 1.5),
        ("S2", date(2026, 1, 1), 1, 2, 10.0, 0, 0.0, None, None),
    ]


def test_promotion_uplift_per_row_on_weekdays_and_against_prior_period(new_year):
    assert new_year("promotion_uplift") == approx_rows(
        ("No Promotion", 7, 358.0, 19, 358 / 7, 19 / 7, None),
        ("With Promotion", 2, 99.0, 11, 49.5, 5.5, 1950 / 19),
    )
    assert new_year("weekday_promotion_effect") == approx_rows((5.5, 16 / 3, 3.125))
    assert new_year("campaign_lift") == [
        ("PROMO01", 10.0, 1, 1, 10, 90.0, 2.0, 20.0, 5.0, 4.5)
    ]


def test_discount_before_promotion_start_is_a_window_violation(new_year):
    assert new_year("promotion_window_violations") == [
        (date(2025, 12, 19), "S1", "P1", "PROMO01", 1, "early", 1, 1.0)
    ]


def test_future_rows_are_generated_for_single_row_series(new_year):
    columns = (
        "date",
        "promotion_id",
        "net_unit_price",
        "week_of_year",
        "is_weekend",
        "category_month",
    )
    assert new_year("future_rows", *columns, where="product_id = 'P5'") == [
        (date(2026, 1, day), "PROMO00", 99.0, 1 if day < 5 else 2, day < 5, "Snacks_1")
        for day in range(3, 10)
    ]


def test_missing_days_are_reported_as_gaps_and_filled_with_zero(steady):
    assert steady("series_gaps") == [
        ("S3", "P1", days_before_last(30), days_before_last(8), 23, False),
        ("S3", "P1", days_before_last(6), days_before_last(2), 5, False),
        ("S3", "P1", LAST_DAY, LAST_DAY, 1, True),
    ]
    assert steady("gap_filled_features", where="store_id = 'S3'") == approx_rows(
        (
            days_before_last(1),
            "S3",
            "P1",
            14,
            False,
            0.0,
            0.0,
            0.0,
            30.0,
            1.0,
            0.5,
            37 / 30,
            sqrt(7),
            0.0,
        ),
        (
            LAST_DAY,
            "S3",
            "P1",
            0,
            True,
            14.0,
            7.0,
            0.0,
            0.0,
            3.0,
            1.5,
            0.7,
            sqrt(182 / 6),
            0.0,
        ),
    )


def test_inputs_are_standardized_with_training_set_statistics(steady):
    columns = "store_id", "is_test", "unit_price", "lag_1", "day_of_month", "month"
    assert steady(
        "standardize_inputs", *columns, where="date = '2026-10-01'"
    ) == approx_rows(
        ("S1", True, 1.0, 1.0, -57.0, 1.0), ("S2", True, -1.0, -1.0, -57.0, 1.0)
    )


def test_one_hot_encoding_ignores_month_unseen_in_training(steady):
    assert steady(
        "one_hot_inputs",
        where="store_id = 'S2' AND date IN ('2026-09-30', '2026-10-01')",
    ) == [
        (date(2026, 9, 30), "S2", "P6", False, 15, [1, 3, 4, 6, 8, 10, 12, 14]),
        (date(2026, 10, 1), "S2", "P6", True, 15, [1, 3, 4, 6, 8, 12, 14]),
    ]


def test_drift_is_zero_for_equal_distributions_and_large_for_unseen_values(steady):
    disjoint_psi = 2 * 0.9999 * log(10_000)
    category_month_psi = 2 * sum(
        (share - 0.0001) * log(share / 0.0001)
        for share in (1 / 2, 31 / 180, 30 / 180, 29 / 180)
    )
    assert steady(
        "input_drift",
        where="input_name IN ('category_month', 'lag_1', 'month', 'store_id')",
    ) == approx_rows(
        ("category_month", "categorical", category_month_psi, 180),
        ("lag_1", "numeric", 0.0, 0),
        ("month", "numeric", disjoint_psi, 180),
        ("store_id", "categorical", 0.0, 0),
    )


def test_baseline_backtest_has_error_only_on_outlier_day(steady):
    assert steady("baseline_backtest", where="mae > 0") == approx_rows(
        (days_before_last(7), 7, 2, 26, 12.0, 7.0, sqrt(98))
    )


def test_thirty_percent_safety_stock_covers_last_week_demand(steady):
    assert steady("safety_stock_backtest", where="category = 'Drinks'") == approx_rows(
        ("Drinks", 0, 12, 11, 854, 14, 0, 840 / 854),
        ("Drinks", 15, 12, 11, 854, 3, 121, 851 / 854),
        ("Drinks", 30, 12, 12, 854, 0, 238, 1.0),
        ("Drinks", 50, 12, 12, 854, 0, 406, 1.0),
    )


def test_seven_day_lead_time_causes_stockout_every_other_week(steady):
    """Target stock is 81. With a 7-day lead time, weekly opening stock starts at 81, then alternates 11 and 70."""
    assert steady(
        "replenishment_replay", where="store_id = 'S1' AND lead_days <> 3"
    ) == approx_rows(
        ("S1", "P1", 0, 854, 3, 770, 1, (11 * 287 + 276) / 84, 0, 0),
        (
            "S1",
            "P1",
            7,
            854,
            6 * 59 + 14,
            6 * 70 + 5 * 11,
            36,
            (287 + 6 * 1 + 5 * 210) / 84,
            0,
            70,
        ),
    )


def test_new_series_forecast_preserves_ratio_to_peer_series(steady):
    expected = approx_rows((date(2026, 12, 30), "S3", "P1", 3, 1, 1.7, 1.7 * 17))
    assert steady("new_series_forecast", where="date = '2026-12-30'") == expected


def make_single_series(spark, quantities: list[int]):
    """Build a single-series DataFrame with one row every other day, starting at ``DAY``."""
    rows = [
        (DAY + timedelta(days=2 * i), "S1", "P1", "PROMO00", qty, 2.0)
        for i, qty in enumerate(quantities)
    ]
    ddl = "date date, store_id string, product_id string, promotion_id string, qty bigint, unit_price double"
    return create_small_dataframe(spark, rows, ddl)


def test_bulk_order_requires_history_and_must_exceed_both_thresholds(spark):
    quantities = [900, *[10] * 29, 35, 36, *[2] * 28, 21, 22]
    actual = to_sorted_tuples(
        find_bulk_orders(make_single_series(spark, quantities)),
        "qty",
        "usual_qty",
        "affected_rows",
        "affects_forecast",
    )
    assert actual == [(22, 2.0, 0, True), (36, 10.0, 30, False)]


def test_zero_sales_run_requires_at_least_ten_lost_units(spark):
    quantities = [9, 0, 0, 0, *[5] * 30, 0, 0, *[9] * 30, 0, *[20] * 30, 0]
    actual = to_sorted_tuples(
        find_zero_sales_runs(make_single_series(spark, quantities)),
        "zero_days",
        "usual_qty",
        "lost_revenue",
        "is_open",
    )
    assert actual == [(1, 20.0, 40.0, True), (2, 5.0, 20.0, False)]


def test_store_transfers_match_largest_shortage_to_largest_surplus_first(spark):
    balances = {"G1": 5, "G2": 5, "G3": 2, "T1": -3, "T2": -7, "T3": -3}
    rows = [
        (
            "P1",
            store,
            2.0,
            3 + units,
            3,
            max(-units, 0),
            "Overstock Risk" if units > 0 else "Need Order",
        )
        for store, units in balances.items()
    ]
    qty_ddl = "current_inventory_qty bigint, recommended_stock_qty bigint, recommended_order_qty bigint"
    ddl = f"product_id string, store_id string, unit_price double, {qty_ddl}, stock_status string"
    assert to_sorted_tuples(
        plan_store_transfers(create_small_dataframe(spark, rows, ddl))
    ) == [
        ("P1", "G1", "T2", 5, 10.0, 0),
        ("P1", "G2", "T1", 3, 6.0, 0),
        ("P1", "G2", "T2", 2, 4.0, 0),
        ("P1", "G3", "T3", 2, 4.0, 1),
    ]
