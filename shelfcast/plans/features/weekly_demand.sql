-- Each series by week, with the change from the calendar week before.
-- uses: retail_dataset
WITH weeks AS (
    SELECT store_id, product_id, date_trunc('week', date)::DATE AS week_start, count(*) AS day_count,
           count(*) FILTER (has_promo) AS promo_days, sum(qty)::BIGINT AS qty, sum(revenue) AS revenue
    FROM retail_dataset GROUP BY ALL
)
SELECT w.*, w.qty - earlier.qty AS qty_change
FROM weeks w LEFT JOIN weeks earlier
    ON earlier.store_id = w.store_id AND earlier.product_id = w.product_id AND earlier.week_start = w.week_start - 7
