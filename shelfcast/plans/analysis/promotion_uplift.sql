-- Promoted against unpromoted rows.
-- uses: retail_dataset
WITH sides AS (
    SELECT if(has_promo, 'With Promotion', 'No Promotion') AS promo_status, count(*) AS row_count,
           sum(revenue) AS total_revenue, sum(qty)::BIGINT AS total_qty,
           avg(revenue) AS avg_revenue, avg(qty) AS avg_qty
    FROM retail_dataset GROUP BY 1
)
SELECT s.*, (s.avg_qty / nullif(base.avg_qty, 0) - 1) * 100 AS uplift_percent
FROM sides s LEFT JOIN sides base ON s.promo_status = 'With Promotion' AND base.promo_status = 'No Promotion'
