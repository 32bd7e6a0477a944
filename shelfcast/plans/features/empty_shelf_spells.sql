-- The runs of rows without a sale that cost at least ten units at the mean of the 30 rows before.
-- uses: retail_dataset
WITH numbered AS (
    SELECT *, row_number() OVER series AS row_no, count(*) OVER (PARTITION BY store_id, product_id) AS series_rows,
           sum(qty) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS earlier_qty
    FROM retail_dataset
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
), zeros AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS spell
    FROM numbered WHERE qty = 0
)
SELECT store_id, product_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS zero_days,
       arg_min(earlier_qty, date) / 30 AS usual_qty, zero_days * usual_qty AS lost_qty,
       lost_qty * unit_price AS lost_revenue, max(row_no) = series_rows AS is_open
FROM zeros GROUP BY store_id, product_id, unit_price, series_rows, spell
HAVING min(row_no) > 30 AND count(*) * arg_min(earlier_qty, date) >= 300
