-- Repeated keys and surplus rows, per raw table.
WITH keys AS (
    SELECT 'sales' AS table_name, count(*) AS copies FROM sales_transaction GROUP BY date, store_id, product_id
    UNION ALL SELECT 'products', count(*) FROM product_master GROUP BY product_id
    UNION ALL SELECT 'stores', count(*) FROM store_master GROUP BY store_id
    UNION ALL SELECT 'promotions', count(*) FROM promotion_master GROUP BY promotion_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(copies), 0)::BIGINT - count(copies) AS surplus_rows
FROM (VALUES ('sales'), ('products'), ('stores'), ('promotions')) tables (table_name) LEFT JOIN keys USING (table_name)
GROUP BY table_name
