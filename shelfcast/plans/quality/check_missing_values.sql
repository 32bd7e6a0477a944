-- Null, NaN and empty values, per required column.
WITH filled_cells AS (
    SELECT 'sales' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS('date|_id'), '')),
           count(nullif(COLUMNS('qty|revenue')::VARCHAR LIKE '%nan', true))
    FROM sales_transaction
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS('product_|category'), '')),
           count(nullif(COLUMNS('price|demand')::VARCHAR LIKE '%nan', true))
    FROM product_master
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS('store_'), '')),
           count(nullif(COLUMNS('multiplier')::VARCHAR LIKE '%nan', true))
    FROM store_master
    UNION ALL BY NAME
    SELECT 'promotions' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS('promotion_|_date'), '')),
           count(nullif(COLUMNS('discount|boost')::VARCHAR LIKE '%nan', true))
    FROM promotion_master
)
SELECT table_name, column_name, row_count, row_count - filled AS violations
FROM (UNPIVOT filled_cells ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
