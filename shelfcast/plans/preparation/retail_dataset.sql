-- The valid sales row that wins each series and day, described and priced.
-- uses: screened_sales
SELECT sales_date AS date, store_id, product_id, promotion_id, qty, revenue, product_name, category, unit_price,
       base_demand, store_name, store_type, demand_multiplier, promotion_name, discount_percent, demand_boost,
       promo_start_date, promo_end_date, has_promo, net_unit_price, expected_revenue, revenue_diff
FROM screened_sales WHERE reason IS NULL
