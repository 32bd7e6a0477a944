-- The reorder policy on the training-free forecast, worked out in whole hundredths of a unit.
-- uses: baseline_forecast, inventory_snapshot
WITH demand AS (
    SELECT store_id, store_name, store_type, product_id, product_name, category, unit_price,
           min(date) AS forecast_start_date, max(date) AS forecast_end_date,
           sum(f.forecast_qty::DECIMAL(18, 2))::DOUBLE AS forecast_qty,
           sum(forecast_revenue::DECIMAL(18, 2))::DOUBLE AS forecast_revenue, count(*)::INT AS forecast_days,
           (sum(f.forecast_qty::DECIMAL(18, 2)) * 100)::BIGINT AS hundredths
    FROM baseline_forecast f GROUP BY ALL
)
SELECT demand.* EXCLUDE (hundredths), inventory_date, current_inventory_qty, inventory_value, recent_avg_daily_qty,
       recent_max_daily_qty, inventory_coverage_days, (15 * hundredths + 9999) // 10000 AS safety_stock_qty,
       (hundredths + 100 * safety_stock_qty + 99) // 100 AS recommended_stock_qty,
       greatest(recommended_stock_qty - current_inventory_qty, 0) AS recommended_order_qty,
       (100 * current_inventory_qty - hundredths) / 100 AS projected_remaining_qty,
       CASE WHEN recommended_order_qty > 0 THEN 'Need Order'
            WHEN 2 * current_inventory_qty > 3 * recommended_stock_qty THEN 'Overstock Risk'
            ELSE 'Enough Stock' END AS stock_status
FROM demand JOIN inventory_snapshot USING (store_id, product_id)
