-- The errors of seven rules of thumb on the test rows.
-- uses: split_features
WITH train AS (
    SELECT count(*) AS train_rows, avg(qty) AS train_mean FROM split_features WHERE NOT is_test
), scored AS (
    UNPIVOT (SELECT *, (SELECT train_mean FROM train) AS train_mean FROM split_features WHERE is_test)
    ON train_mean, lag_1, lag_7, rolling_mean_7, rolling_mean_14, rolling_mean_30, rolling_median_7
    INTO NAME model VALUE prediction
), metrics AS (
    SELECT model, (SELECT train_rows FROM train) AS train_rows, count(*) AS test_rows, min(date) AS test_start_date,
           max(date) AS test_end_date, avg(abs(qty - prediction)) AS mae, sqrt(avg((qty - prediction) ** 2)) AS rmse
    FROM scored GROUP BY model
)
SELECT *, (row_number() OVER (ORDER BY rmse, model))::INT AS rmse_rank FROM metrics
