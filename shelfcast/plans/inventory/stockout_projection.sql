-- The series whose training-free forecast uses up their stock.
-- uses: baseline_forecast, inventory_snapshot
WITH running AS (
    SELECT store_id, product_id, date, s.unit_price, current_inventory_qty, greatest(current_inventory_qty, 0) AS stock,
           sum(forecast_qty::DECIMAL(18, 2)) OVER (PARTITION BY store_id, product_id ORDER BY date) AS demand
    FROM baseline_forecast JOIN inventory_snapshot s USING (store_id, product_id)
)
SELECT store_id, product_id, current_inventory_qty, min(date) FILTER (demand > stock) AS stockout_date,
       (max(date) - stockout_date + 1)::INT AS short_days, (arg_max(demand, date) - stock)::DOUBLE AS lost_qty,
       lost_qty * unit_price AS lost_revenue
FROM running GROUP BY store_id, product_id, current_inventory_qty, stock, unit_price HAVING max(demand) > stock
