-- Every offending value of the raw tables, with the number of rows that have it.
-- uses: dated_sales, dated_promotions, check_foreign_keys, check_missing_values
WITH texts (check_name, table_name, column_names, bad_text) AS (
    SELECT 'dates', 'sales', ['date'], [date] FROM dated_sales WHERE sales_date IS NULL
    UNION ALL SELECT 'dates', 'promotions', ['start_date'], [start_date] FROM dated_promotions
              WHERE promo_start_date IS NULL
    UNION ALL SELECT 'dates', 'promotions', ['end_date'], [end_date] FROM dated_promotions WHERE promo_end_date IS NULL
    UNION ALL SELECT 'business_rules', 'promotions', ['start_date', 'end_date'], [start_date, end_date]
              FROM dated_promotions WHERE promo_start_date > promo_end_date
    UNION ALL SELECT 'primary_keys', 'sales', ['date', 'store_id', 'product_id'], [date, store_id, product_id]
              FROM sales_transaction
    UNION ALL SELECT 'primary_keys', 'products', ['product_id'], [product_id] FROM product_master
    UNION ALL SELECT 'primary_keys', 'stores', ['store_id'], [store_id] FROM store_master
    UNION ALL SELECT 'primary_keys', 'promotions', ['promotion_id'], [promotion_id] FROM promotion_master
), numbers (table_name, column_name, bad_number) AS (
    SELECT 'sales', 'qty', qty::DOUBLE FROM sales_transaction WHERE qty < 0
    UNION ALL SELECT 'sales', 'revenue', revenue FROM sales_transaction WHERE revenue < 0
    UNION ALL SELECT 'products', 'unit_price', unit_price FROM product_master WHERE unit_price <= 0
    UNION ALL SELECT 'products', 'base_demand', base_demand FROM product_master WHERE base_demand < 0
    UNION ALL SELECT 'stores', 'demand_multiplier', demand_multiplier FROM store_master WHERE demand_multiplier <= 0
    UNION ALL SELECT 'promotions', 'discount_percent', discount_percent FROM promotion_master
              WHERE discount_percent::VARCHAR NOT LIKE '%nan' AND (discount_percent < 0 OR discount_percent > 100)
    UNION ALL SELECT 'promotions', 'demand_boost', demand_boost FROM promotion_master WHERE demand_boost < 0
)
SELECT check_name, table_name, column_names, bad_text, NULL::DOUBLE AS bad_number, count(*) AS row_count
FROM texts GROUP BY ALL HAVING check_name <> 'primary_keys' OR count(*) > 1
UNION ALL SELECT 'business_rules', table_name, [column_name], NULL, bad_number, count(*) FROM numbers GROUP BY ALL
UNION ALL SELECT 'foreign_keys', 'sales', [key_name], [key_value], NULL, sales_rows FROM check_foreign_keys
UNION ALL SELECT 'missing_values', table_name, [column_name], NULL, NULL, violations FROM check_missing_values
          WHERE violations > 0
