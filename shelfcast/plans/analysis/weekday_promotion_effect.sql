-- Mean daily units with and without a promotion, Monday to Friday.
-- uses: retail_dataset
SELECT avg(qty) FILTER (has_promo) AS promo_avg_daily_qty, avg(qty) FILTER (NOT has_promo) AS no_promo_avg_daily_qty,
       (promo_avg_daily_qty / nullif(no_promo_avg_daily_qty, 0) - 1) * 100 AS effect_percent
FROM (SELECT has_promo, sum(qty) AS qty FROM retail_dataset WHERE isodow(date) <= 5 GROUP BY date, has_promo)
