-- The dataset's totals per date, store type and category.
-- uses: retail_dataset
SELECT date, store_type, category, count(*) AS series_count, count(*) FILTER (has_promo) AS promo_series,
       sum(qty)::BIGINT AS qty, sum(revenue) AS revenue
FROM retail_dataset GROUP BY ALL
