-- The size and period of the train and test sides.
-- uses: split_features
SELECT if(is_test, 'test', 'train') AS side, cutoff_date, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT (store_id, product_id)) AS series_count,
       count(DISTINCT (store_id, product_id)) FILTER (sides = 1) AS exclusive_series, sum(qty)::BIGINT AS total_qty
FROM (SELECT *, count(DISTINCT is_test) OVER (PARTITION BY store_id, product_id) AS sides FROM split_features)
GROUP BY is_test, cutoff_date
