-- Mean and peak daily units of each series in the dataset's last 30 days.
-- uses: retail_dataset
SELECT store_id, product_id, store_name, product_name, category, unit_price, count(*) AS day_count,
       avg(qty) AS recent_avg_daily_qty, max(qty) AS recent_max_daily_qty
FROM retail_dataset WHERE date > (SELECT max(date) - 30 FROM retail_dataset) GROUP BY ALL
