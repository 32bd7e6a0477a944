-- Each store's month against the same month a year earlier, over the series that are in both.
-- uses: retail_dataset
WITH months AS (
    SELECT store_id, product_id, date_trunc('month', date)::DATE AS month_start,
           sum(qty) AS qty, sum(revenue) AS revenue
    FROM retail_dataset GROUP BY ALL
)
SELECT m.store_id, m.month_start, count(*) AS series_count, sum(m.qty)::BIGINT AS qty, sum(m.revenue) AS revenue,
       sum(p.qty)::BIGINT AS prior_qty, sum(p.revenue) AS prior_revenue,
       sum(m.qty) / nullif(prior_qty, 0) AS qty_ratio, sum(m.revenue) / nullif(prior_revenue, 0) AS revenue_ratio
FROM months m JOIN months p
    ON p.store_id = m.store_id AND p.product_id = m.product_id AND p.month_start + INTERVAL 1 YEAR = m.month_start
GROUP BY m.store_id, m.month_start
