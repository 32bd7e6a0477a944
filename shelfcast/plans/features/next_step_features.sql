-- The last 30 quantities of each series that has as many, and the features of its next row.
-- uses: retail_dataset
WITH histories AS (
    SELECT store_id, product_id, max(date) AS last_date, list(qty::DOUBLE ORDER BY date)[-30:] AS history
    FROM retail_dataset GROUP BY store_id, product_id HAVING count(*) >= 30
)
SELECT *, history[-1] AS lag_1, history[-7] AS lag_7, history[-14] AS lag_14, history[-30] AS lag_30,
       list_avg(history[-7:]) AS rolling_mean_7, list_avg(history[-14:]) AS rolling_mean_14,
       list_avg(history) AS rolling_mean_30, list_stddev_samp(history[-7:]) AS rolling_std_7,
       list_median(history[-7:]) AS rolling_median_7
FROM histories
