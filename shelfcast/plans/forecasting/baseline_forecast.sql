-- The training-free forecast of the seven days after the dataset's last date.
-- uses: blend_forecasts, retail_dataset
SELECT date, store_id, store_name, store_type, product_id, product_name, category, 'PROMO00' AS promotion_id,
       false AS has_promo, unit_price, forecast_qty,
       round_even(forecast_qty * unit_price * 100, 0) / 100 AS forecast_revenue
FROM blend_forecasts
JOIN (SELECT DISTINCT store_id, store_name, store_type, product_id, product_name, category, unit_price
      FROM retail_dataset) USING (store_id, product_id)
WHERE weeks_back = 0
