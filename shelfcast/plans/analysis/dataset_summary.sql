-- The headline figures of the dataset.
-- uses: retail_dataset
SELECT count(*) AS row_count, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS day_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT store_id) AS store_count,
       sum(qty)::BIGINT AS total_qty, sum(revenue) AS total_revenue, total_qty / day_count AS avg_daily_qty
FROM retail_dataset
