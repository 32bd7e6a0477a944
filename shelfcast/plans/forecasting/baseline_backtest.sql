-- The errors of the training-free forecast per past origin and day ahead.
-- uses: blend_forecasts, retail_dataset
SELECT origin_date, horizon_day, count(*) AS scored_rows, sum(qty)::BIGINT AS actual_qty,
       sum(f.forecast_qty) AS forecast_qty, avg(abs(qty - f.forecast_qty)) AS mae,
       sqrt(avg((qty - f.forecast_qty) ** 2)) AS rmse
FROM blend_forecasts f JOIN retail_dataset USING (date, store_id, product_id)
GROUP BY origin_date, horizon_day
