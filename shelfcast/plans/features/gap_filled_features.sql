-- History features by calendar day, with absent days as zero.
-- uses: daily_panel
SELECT date, store_id, product_id, qty, is_filled,
       lag(qty::DOUBLE, 1) OVER series AS lag_1, lag(qty::DOUBLE, 7) OVER series AS lag_7,
       lag(qty::DOUBLE, 14) OVER series AS lag_14, lag(qty::DOUBLE, 30) OVER series AS lag_30,
       avg(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
       avg(qty) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14,
       avg(qty) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30,
       stddev_samp(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
       median(qty::DOUBLE) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_median_7
FROM daily_panel
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
QUALIFY date - min(date) OVER series >= 30
