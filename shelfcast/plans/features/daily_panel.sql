-- Every calendar day of every series, from its first date to the dataset's last.
-- uses: retail_dataset
WITH days AS (
    SELECT unnest(generate_series(min(date), (SELECT max(date) FROM retail_dataset), INTERVAL 1 DAY))::DATE AS date,
           store_id, product_id
    FROM retail_dataset GROUP BY store_id, product_id
)
SELECT date, store_id, product_id, coalesce(d.promotion_id, 'PROMO00') AS promotion_id, coalesce(d.qty, 0) AS qty,
       coalesce(d.revenue, 0) AS revenue, d.qty IS NULL AS is_filled
FROM days LEFT JOIN retail_dataset d USING (date, store_id, product_id)
