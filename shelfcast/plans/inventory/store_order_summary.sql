-- The training-free order plan per store and category.
-- uses: baseline_order_plan
SELECT store_id, category, count(*) FILTER (stock_status = 'Need Order') AS need_order_series,
       count(*) FILTER (stock_status = 'Enough Stock') AS enough_stock_series,
       count(*) FILTER (stock_status = 'Overstock Risk') AS overstock_series,
       sum(recommended_order_qty)::BIGINT AS order_qty, sum(recommended_order_qty * unit_price) AS order_value,
       sum(excess)::BIGINT AS excess_qty, sum(excess * unit_price) AS excess_value
FROM (SELECT *, if(stock_status = 'Overstock Risk', current_inventory_qty - recommended_stock_qty, 0) AS excess
      FROM baseline_order_plan)
GROUP BY store_id, category
