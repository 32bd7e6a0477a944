-- The unbroken runs of filled days.
-- uses: daily_panel, retail_dataset
WITH filled AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_id, product_id ORDER BY date))::INT AS run
    FROM daily_panel WHERE is_filled
)
SELECT store_id, product_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days,
       max(date) = (SELECT max(date) FROM retail_dataset) AS is_open
FROM filled GROUP BY store_id, product_id, run
