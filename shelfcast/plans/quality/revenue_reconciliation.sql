-- Differences between reported and expected revenue, per store.
-- uses: screened_sales
SELECT store_id, count(*) AS checked_rows, count(*) FILTER (abs(revenue_diff) = 0.01) AS one_cent_rows,
       count(*) FILTER (abs(revenue_diff) > 0.01) AS failing_rows, max(abs(revenue_diff)) AS max_abs_diff,
       sum(revenue_diff::DECIMAL(38, 2))::DOUBLE AS net_diff, failing_rows = 0 AS passed
FROM screened_sales
WHERE (fault IS NULL OR fault = 'revenue_mismatch') AND isfinite(revenue_diff)
GROUP BY store_id
