-- The numbers of the training values that each row has among its eight text inputs.
-- uses: split_features
WITH cells AS (
    SELECT date, store_id, product_id, is_test, unnest(range(8)) AS input_no,
           unnest([store_id, product_id, promotion_id, category, store_type, category_month, store_type_category,
                   promo_category]) AS value
    FROM split_features
), slots AS (
    SELECT input_no, value, (row_number() OVER (ORDER BY input_no, value) - 1)::INT AS slot
    FROM cells WHERE NOT is_test GROUP BY input_no, value
)
SELECT date, store_id, product_id, is_test, (SELECT count(*)::INT FROM slots) AS slot_count,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM cells LEFT JOIN slots USING (input_no, value)
GROUP BY date, store_id, product_id, is_test
