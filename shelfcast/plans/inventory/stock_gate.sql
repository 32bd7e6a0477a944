-- The series with several raw stock rows, and those that would be forecast but have no counted quantity.
-- uses: retail_dataset
WITH faults AS (
    SELECT 1 AS check_no, 'repeated_stock' AS check_name, store_id, product_id, count(*) AS stock_rows,
           count(*) - 1 AS violations
    FROM current_inventory GROUP BY store_id, product_id HAVING count(*) > 1
    UNION ALL
    SELECT 2, 'absent_stock', store_id, product_id, count(stock.store_id), 1
    FROM (SELECT store_id, product_id FROM retail_dataset GROUP BY ALL HAVING count(*) >= 30)
    LEFT JOIN current_inventory AS stock USING (store_id, product_id)
    GROUP BY store_id, product_id HAVING count(current_inventory_qty) = 0
)
SELECT *, check_no = min(check_no) OVER () AS stops_run FROM faults
