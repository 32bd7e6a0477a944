-- Every series with its number of tracked days, and its next-day features if it has 30.
-- uses: retail_dataset, next_step_features
SELECT series.*, features.* EXCLUDE (store_id, product_id, last_date, history)
FROM (SELECT store_id, product_id, max(date) AS last_date, least(count(*), 30)::INT AS history_rows
      FROM retail_dataset GROUP BY ALL) series
LEFT JOIN next_step_features features USING (store_id, product_id)
