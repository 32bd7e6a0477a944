-- The history features of all sales, and whether each row was still absent before the last week of arrivals.
-- uses: screened_sales, feature_table
WITH earlier_days AS (
    SELECT DISTINCT sales_date AS date, store_id, product_id FROM screened_sales
    WHERE fault IS NULL AND received_at::DATE <= (SELECT max(received_at)::DATE - 7 FROM sales_transaction)
), earlier_features AS (
    SELECT *, true AS was_stored FROM earlier_days
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) > 30
)
SELECT date, store_id, product_id, qty, lag_1, lag_7, lag_14, lag_30, rolling_mean_7, rolling_mean_14, rolling_mean_30,
       rolling_std_7, rolling_median_7, was_stored IS NULL AS is_new
FROM feature_table LEFT JOIN earlier_features USING (date, store_id, product_id)
