-- The dataset rows that have 30 earlier rows in their series, with all features.
-- uses: retail_dataset
SELECT *, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
       week(date)::INT AS week_of_year, (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month,
       isodow(date) >= 6 AS is_weekend,
       if(has_promo, date - promo_start_date, 0)::INT AS promo_days_since_start,
       if(has_promo, promo_end_date - date, 0)::INT AS promo_days_until_end,
       has_promo AND date = promo_start_date AS is_promo_start_day,
       has_promo AND date = promo_end_date AS is_promo_end_day,
       lag(qty::DOUBLE, 1) OVER series AS lag_1, lag(qty::DOUBLE, 7) OVER series AS lag_7,
       lag(qty::DOUBLE, 14) OVER series AS lag_14, lag(qty::DOUBLE, 30) OVER series AS lag_30,
       avg(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
       avg(qty) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14,
       avg(qty) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30,
       stddev_samp(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
       median(qty::DOUBLE) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_median_7,
       category || '_' || month(date) AS category_month, store_type || '_' || category AS store_type_category,
       if(has_promo, 'promo_', 'no_promo_') || category AS promo_category
FROM retail_dataset
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
QUALIFY row_number() OVER series > 30
