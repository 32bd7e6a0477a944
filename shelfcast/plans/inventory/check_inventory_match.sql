-- What keeps each series out of an order plan, if anything does.
-- uses: retail_dataset, usable_stock
WITH sold AS (
    SELECT store_id, product_id, count(*) AS sales_days, max(date) AS last_date FROM retail_dataset GROUP BY ALL
), counted AS (
    SELECT store_id, product_id, count(*) AS counts, count(current_inventory_qty) AS quantities
    FROM current_inventory WHERE store_id <> '' AND product_id <> '' GROUP BY ALL
)
SELECT store_id, product_id, coalesce(sales_days, 0) AS history_rows, last_date, coalesce(counts, 0) AS stock_rows,
       CASE WHEN sales_days IS NULL THEN 'no_sales'
            WHEN sales_days < 30 THEN 'short_history'
            WHEN coalesce(quantities, 0) = 0 THEN 'no_stock'
            WHEN current_inventory_qty IS NULL THEN 'conflicting_stock'
            WHEN last_date <= max(last_date) OVER () - 30 THEN 'no_recent_sales'
            ELSE 'ready' END AS status
FROM sold FULL JOIN counted USING (store_id, product_id) LEFT JOIN usable_stock USING (store_id, product_id)
