-- Weekends against weekdays.
-- uses: retail_dataset
WITH sides AS (
    SELECT if(isodow(date) >= 6, 'Weekend', 'Weekday') AS day_type, count(DISTINCT date) AS day_count,
           sum(revenue) AS total_revenue, sum(qty)::BIGINT AS total_qty,
           total_revenue / day_count AS avg_daily_revenue, total_qty / day_count AS avg_daily_qty
    FROM retail_dataset GROUP BY 1
)
SELECT s.*, (s.avg_daily_qty / nullif(base.avg_daily_qty, 0) - 1) * 100 AS uplift_percent
FROM sides s LEFT JOIN sides base ON s.day_type = 'Weekend' AND base.day_type = 'Weekday'
