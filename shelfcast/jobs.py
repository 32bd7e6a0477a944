"""Registry of the jobs available from the CLI."""

from shelfcast.plans.analysis import products, promotions, sales
from shelfcast.plans.features import series, table, updates
from shelfcast.plans.forecasting import baseline, forest
from shelfcast.plans.full_run import export_run_outputs, full_run
from shelfcast.plans.inventory import orders, snapshot
from shelfcast.plans.modeling import holdout, inputs
from shelfcast.plans.preparation import dataset, export, uploads
from shelfcast.plans.quality import reports
from shelfcast.streaming import arrivals, live_sales, live_series

# Jobs that write their own tables to the output directory.
BUILD_JOBS = (
    full_run,
    export_run_outputs,
    dataset.retail_dataset,
    dataset.sales_quarantine,
    uploads.load_raw_tables,
    export.ordered_csv_export,
    table.feature_table,
    updates.merge_sales_uploads,
    updates.refresh_feature_table,
    updates.compact_dataset,
    sales.sales_analysis_report,
    inputs.time_split,
    holdout.holdout_evaluation,
    holdout.holdout_predictions,
    holdout.feature_importance,
    forest.demand_forecast,
    forest.forecast_summary,
    forest.fit_forecast_model,
    forest.stored_model_forecast,
    snapshot.inventory_snapshot,
    orders.inventory_recommendation,
    orders.baseline_order_plan,
    live_sales.stream_retail_dataset,
    live_sales.stream_daily_sales,
    live_series.stream_next_step_features,
    live_series.stream_stock_position,
    arrivals.stream_feed_monitor,
    arrivals.stream_sales_files,
)

# Jobs that return a DataFrame for the caller to write.
REPORT_JOBS = (
    dataset.master_row_status,
    uploads.load_sales_files,
    uploads.load_product_files,
    uploads.check_required_columns,
    reports.validation_gate,
    reports.validation_findings,
    reports.check_dates,
    reports.check_primary_keys,
    reports.check_foreign_keys,
    reports.check_missing_values,
    reports.check_business_rules,
    reports.check_join_cardinality,
    reports.revenue_reconciliation,
    reports.quality_profile,
    reports.check_retail_dataset,
    reports.check_features,
    series.daily_panel,
    series.gap_filled_features,
    series.series_gaps,
    series.weekly_demand,
    series.recent_demand,
    series.next_step_features,
    series.future_rows,
    series.bulk_order_days,
    series.empty_shelf_spells,
    sales.dataset_summary,
    sales.master_data_counts,
    sales.monthly_trend,
    sales.category_performance,
    sales.store_type_performance,
    sales.weekend_uplift,
    sales.category_seasonality,
    sales.demand_cube,
    sales.year_over_year_growth,
    sales.demand_factors,
    products.top_products,
    products.top_products_per_store,
    products.abc_classification,
    products.approx_demand_quantiles,
    products.approx_active_assortment,
    promotions.active_promotions,
    promotions.promotion_uplift,
    promotions.weekday_promotion_effect,
    promotions.campaign_lift,
    promotions.promotion_window_violations,
    inputs.standardize_inputs,
    inputs.one_hot_inputs,
    inputs.input_drift,
    holdout.holdout_error_by_segment,
    holdout.linear_baseline,
    holdout.daily_actual_vs_predicted,
    holdout.prediction_sample,
    holdout.naive_holdout_metrics,
    forest.promotion_scenario_forecast,
    forest.forecast_backtest,
    baseline.baseline_forecast,
    baseline.new_series_forecast,
    baseline.baseline_backtest,
    baseline.safety_stock_backtest,
    baseline.replenishment_replay,
    snapshot.stock_quarantine,
    snapshot.stock_gate,
    snapshot.inventory_totals,
    snapshot.check_inventory_match,
    orders.forecast_totals,
    orders.store_order_summary,
    orders.stockout_projection,
    orders.stock_transfers,
)

JOBS = {job.__name__: job for job in BUILD_JOBS + REPORT_JOBS}
