-- Every raw sales row with its master columns, its prices and the reason for leaving it out, if there is one.
-- uses: dated_sales, checked_masters
WITH joined AS (
    SELECT s.*, p.product_name, p.category, p.unit_price, p.base_demand, t.store_name, t.store_type,
           t.demand_multiplier, m.promotion_name, m.discount_percent, m.demand_boost, m.promo_start_date,
           m.promo_end_date, s.promotion_id <> 'PROMO00' AS has_promo,
           round_even(p.unit_price * (1 - m.discount_percent / 100) * 100, 0) / 100 AS net_unit_price,
           round_even(s.qty * p.unit_price * (1 - m.discount_percent / 100) * 100, 0) / 100 AS expected_revenue,
           round_even((s.revenue - expected_revenue) * 100, 0) / 100 AS revenue_diff
    FROM dated_sales s
    LEFT JOIN checked_masters p ON p.product_id = s.product_id AND p.status = 'usable'
    LEFT JOIN checked_masters t ON t.store_id = s.store_id AND t.status = 'usable'
    LEFT JOIN checked_masters m ON m.promotion_id = s.promotion_id AND m.status = 'usable'
), faults AS (
    SELECT *, CASE WHEN missing_cells > 0 THEN 'missing_value'
                   WHEN sales_date IS NULL THEN 'bad_date'
                   WHEN product_name IS NULL THEN 'no_product'
                   WHEN store_name IS NULL THEN 'no_store'
                   WHEN promotion_name IS NULL THEN 'no_promotion'
                   WHEN qty < 0 OR revenue < 0 THEN 'negative_value'
                   WHEN NOT abs(revenue_diff) <= 0.01 THEN 'revenue_mismatch' END AS fault
    FROM joined
)
SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN row_number() OVER best_first > 1 THEN 'superseded' END AS reason
FROM faults
WINDOW best_first AS (PARTITION BY date, store_id, product_id, fault
                      ORDER BY received_at DESC, qty DESC, revenue DESC, promotion_id DESC)
