-- Demand by every subset of store type, category, quarter and promotion.
-- uses: retail_dataset
SELECT grouping(store_type, category, quarter, has_promo)::INT AS rolled_up, store_type, category, quarter, has_promo,
       count(*) AS row_count, count(DISTINCT product_id) AS product_count, sum(d.qty)::BIGINT AS qty,
       sum(revenue) AS revenue, avg(d.qty) AS avg_qty
FROM (SELECT *, quarter(date)::INT AS quarter FROM retail_dataset) d
GROUP BY CUBE (store_type, category, quarter, has_promo) HAVING count(*) > 0
