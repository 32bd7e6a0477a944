-- Each promotion's sales against the unpromoted mean of the same series in the 30 days before it.
-- uses: retail_dataset
WITH promoted AS (
    SELECT p.date, p.store_id, p.product_id, p.promotion_id, p.discount_percent, p.qty, p.revenue, p.unit_price,
           avg(b.qty) AS baseline
    FROM retail_dataset p JOIN retail_dataset b
        ON b.store_id = p.store_id AND b.product_id = p.product_id AND NOT b.has_promo
        AND b.date BETWEEN p.promo_start_date - 30 AND p.promo_start_date - 1
    WHERE p.has_promo AND p.date BETWEEN p.promo_start_date AND p.promo_end_date
    GROUP BY ALL
)
SELECT promotion_id, discount_percent, count(DISTINCT (store_id, product_id)) AS series_count, count(*) AS row_count,
       sum(p.qty)::BIGINT AS qty, sum(p.revenue) AS revenue, sum(baseline) AS baseline_qty,
       sum(baseline * unit_price) AS baseline_revenue, sum(p.qty) / nullif(baseline_qty, 0) AS qty_ratio,
       sum(p.revenue) / nullif(baseline_revenue, 0) AS revenue_ratio
FROM promoted p GROUP BY promotion_id, discount_percent
