-- The rows that sold far more than the median of the 30 rows before them.
-- uses: retail_dataset
WITH judged AS (
    SELECT date, store_id, product_id, promotion_id, qty,
           median(qty::DOUBLE) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS usual_qty,
           count(*) OVER (series ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)::INT AS affected_rows
    FROM retail_dataset
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
    QUALIFY row_number() OVER series > 30
)
SELECT date, store_id, product_id, promotion_id, qty, usual_qty, qty - usual_qty AS excess_qty, affected_rows,
       affected_rows < 30 AS affects_forecast
FROM judged WHERE qty > 3.5 * usual_qty AND qty >= usual_qty + 20
