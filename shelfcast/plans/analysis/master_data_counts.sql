-- The numbers of usable master rows.
-- uses: checked_masters
WITH usable AS (SELECT * FROM checked_masters WHERE status = 'usable')
SELECT 'products' AS measure, 'all' AS label, count(product_id) AS total FROM usable
UNION ALL SELECT 'categories', 'all', count(DISTINCT category) FROM usable
UNION ALL SELECT 'stores', 'all', count(store_id) FROM usable
UNION ALL SELECT 'promotions', 'all', count(promotion_id) FROM usable
UNION ALL SELECT 'stores_by_type', store_type, count(*) FROM usable WHERE table_name = 'stores' GROUP BY store_type
