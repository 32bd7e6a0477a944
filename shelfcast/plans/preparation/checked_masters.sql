-- Each distinct master row with its copies and status. The three masters share one table, padded with nulls.
-- uses: dated_promotions
WITH distinct_rows AS (
    SELECT 'products' AS table_name, product_id AS master_id, *, count(*) AS copies,
           product_id <> '' AND product_name <> '' AND category <> ''
               AND unit_price::VARCHAR NOT LIKE '%nan' AND base_demand IS NOT NULL AS is_complete,
           unit_price > 0 AND base_demand >= 0 AS obeys_rules
    FROM product_master GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, store_id AS master_id, *, count(*) AS copies,
           store_id <> '' AND store_name <> '' AND store_type <> ''
               AND demand_multiplier::VARCHAR NOT LIKE '%nan' AS is_complete,
           demand_multiplier > 0 AS obeys_rules
    FROM store_master GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'promotions' AS table_name, promotion_id AS master_id, *, count(*) AS copies,
           promotion_id <> '' AND promotion_name <> '' AND start_date <> '' AND end_date <> ''
               AND discount_percent::VARCHAR NOT LIKE '%nan' AND demand_boost::VARCHAR NOT LIKE '%nan' AS is_complete,
           promo_start_date IS NULL OR promo_end_date IS NULL AS has_bad_date,
           discount_percent BETWEEN 0 AND 100 AND demand_boost >= 0
               AND promo_start_date <= promo_end_date AS obeys_rules
    FROM dated_promotions GROUP BY ALL
), faults AS (
    SELECT *, CASE WHEN is_complete IS NOT TRUE THEN 'missing_value'
                   WHEN has_bad_date THEN 'bad_date'
                   WHEN NOT obeys_rules THEN 'broken_rule' END AS fault
    FROM distinct_rows
)
SELECT *, CASE WHEN fault IS NOT NULL THEN fault
               WHEN count(*) OVER (PARTITION BY table_name, master_id, fault) > 1 THEN 'conflict'
               ELSE 'usable' END AS status
FROM faults
