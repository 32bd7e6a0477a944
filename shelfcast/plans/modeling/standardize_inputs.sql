-- The numeric inputs, centred and scaled by the training rows.
-- uses: split_features
WITH numbers AS (
    SELECT date, store_id, product_id, is_test, unit_price, discount_percent, has_promo::DOUBLE AS has_promo,
           net_unit_price,
           COLUMNS('^(year|month|quarter|week_|day_|is_weekend|promo_days_|is_promo_|lag_|rolling_)')::DOUBLE
    FROM split_features
)
SELECT date, store_id, product_id, is_test,
       (COLUMNS(* EXCLUDE (date, store_id, product_id, is_test))
            - avg(COLUMNS(* EXCLUDE (date, store_id, product_id, is_test))) FILTER (NOT is_test) OVER ())
       / coalesce(nullif(
            stddev_pop(COLUMNS(* EXCLUDE (date, store_id, product_id, is_test))) FILTER (NOT is_test) OVER (), 0), 1)
FROM numbers
