-- The ids in sales that appear in no raw master row.
SELECT 'product_id' AS key_name, product_id AS key_value, count(*) AS sales_rows
FROM sales_transaction ANTI JOIN product_master USING (product_id) WHERE product_id <> '' GROUP BY product_id
UNION ALL
SELECT 'store_id', store_id, count(*)
FROM sales_transaction ANTI JOIN store_master USING (store_id) WHERE store_id <> '' GROUP BY store_id
UNION ALL
SELECT 'promotion_id', promotion_id, count(*)
FROM sales_transaction ANTI JOIN promotion_master USING (promotion_id) WHERE promotion_id <> '' GROUP BY promotion_id
