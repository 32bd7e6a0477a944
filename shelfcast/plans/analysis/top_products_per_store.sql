-- The five products with the most units in each store and month.
-- uses: retail_dataset
WITH totals AS (
    SELECT store_id, date_trunc('month', date)::DATE AS month_start, product_id,
           sum(qty)::BIGINT AS qty, sum(revenue) AS revenue
    FROM retail_dataset GROUP BY ALL
)
SELECT store_id, month_start, (row_number() OVER (store_month ORDER BY qty DESC, product_id))::INT AS qty_rank,
       product_id, qty, revenue, 100 * qty / nullif(sum(qty) OVER store_month, 0) AS qty_share_percent
FROM totals
WINDOW store_month AS (PARTITION BY store_id, month_start)
QUALIFY qty_rank <= 5
