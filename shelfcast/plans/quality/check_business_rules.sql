-- The raw rows that break each value rule.
-- uses: dated_promotions
SELECT 'sales' AS table_name, 'negative_qty' AS rule_name, count(*) AS violations FROM sales_transaction WHERE qty < 0
UNION ALL SELECT 'sales', 'negative_revenue', count(*) FROM sales_transaction WHERE revenue < 0
UNION ALL SELECT 'products', 'non_positive_price', count(*) FROM product_master WHERE unit_price <= 0
UNION ALL SELECT 'products', 'negative_base_demand', count(*) FROM product_master WHERE base_demand < 0
UNION ALL SELECT 'stores', 'non_positive_multiplier', count(*) FROM store_master WHERE demand_multiplier <= 0
UNION ALL SELECT 'promotions', 'discount_out_of_range', count(*) FROM promotion_master
          WHERE discount_percent::VARCHAR NOT LIKE '%nan' AND (discount_percent < 0 OR discount_percent > 100)
UNION ALL SELECT 'promotions', 'negative_boost', count(*) FROM promotion_master WHERE demand_boost < 0
UNION ALL SELECT 'promotions', 'start_after_end', count(*) FROM dated_promotions WHERE promo_start_date > promo_end_date
