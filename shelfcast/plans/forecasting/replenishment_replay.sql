-- Twelve weeks of weekly orders up to the recommended stock, day by day, for three lead times.
-- uses: blend_forecasts, retail_dataset
WITH RECURSIVE targets AS MATERIALIZED (
    SELECT store_id, product_id, weeks_back, origin_date AS date,
           sum((forecast_qty::DECIMAL(18, 2) * 100)::BIGINT)::BIGINT AS hundredths,
           (hundredths + 99) // 100 + (hundredths * 15 + 9999) // 10000 AS target
    FROM blend_forecasts WHERE weeks_back > 0 GROUP BY store_id, product_id, weeks_back, origin_date
), closings AS (
    SELECT store_id, product_id, unnest([0, 3, 7]) AS lead_days, date, 0 AS day_no, 0::BIGINT AS demand,
           target AS opening, target AS stock, 0::BIGINT AS on_the_way, 0::BIGINT AS ordered, []::BIGINT[] AS orders
    FROM targets WHERE weeks_back = 12
    UNION ALL
    SELECT store_id, product_id, lead_days, date, day_no + 1, coalesce(qty, 0) AS wanted,
           stock + arriving AS available, greatest(available - wanted, 0) AS left_over,
           on_the_way + ordered - arriving AS undelivered,
           greatest(coalesce(target - left_over - undelivered, 0), 0) AS new_order, orders || [new_order]
    FROM (SELECT * REPLACE (date + 1 AS date), coalesce(orders[-1 - lead_days], 0) AS arriving FROM closings)
    LEFT JOIN (SELECT date, store_id, product_id, qty FROM retail_dataset) USING (date, store_id, product_id)
    LEFT JOIN targets USING (date, store_id, product_id)
    WHERE day_no < 84
)
SELECT store_id, product_id, lead_days, sum(demand)::BIGINT AS demand_qty,
       sum(greatest(demand - opening, 0))::BIGINT AS lost_qty, sum(ordered)::BIGINT AS ordered_qty,
       count(*) FILTER (demand > opening)::INT AS stockout_days, avg(stock) AS avg_stock,
       arg_max(stock, day_no) AS end_stock, arg_max(on_the_way + ordered, day_no) AS on_order_qty
FROM closings WHERE day_no > 0 GROUP BY store_id, product_id, lead_days
