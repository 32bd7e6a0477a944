-- The population stability index of each model input between training and test rows.
-- uses: split_features
WITH numbers AS (
    SELECT is_test, input_name, round(value, 6) AS value
    FROM (SELECT is_test, unit_price, discount_percent, has_promo::DOUBLE AS has_promo, net_unit_price,
                 COLUMNS('^(year|month|quarter|week_|day_|is_weekend|promo_days_|is_promo_|lag_|rolling_)')::DOUBLE
          FROM split_features)
    UNPIVOT (value FOR input_name IN (COLUMNS(* EXCLUDE is_test)))
), training AS (
    SELECT input_name, ordered[1] AS least, ordered[-1] AS greatest,
           [ordered[(len(ordered) * decile + 9) // 10] FOR decile IN range(1, 10)] AS edges
    FROM (SELECT input_name, list(value ORDER BY value) AS ordered FROM numbers WHERE NOT is_test GROUP BY input_name)
), binned AS (
    SELECT input_name, 'numeric' AS input_kind, is_test, len([edge FOR edge IN edges IF edge < value])::VARCHAR AS bin,
           value NOT BETWEEN least AND greatest AS unseen
    FROM numbers JOIN training USING (input_name)
    UNION ALL
    SELECT input_name, 'categorical', is_test, value, bool_and(is_test) OVER (PARTITION BY input_name, value)
    FROM split_features
    UNPIVOT (value FOR input_name IN (store_id, product_id, promotion_id, category, store_type, category_month,
                                      store_type_category, promo_category))
), shares AS (
    SELECT input_name, input_kind, count(*) FILTER (unseen) AS unseen_rows,
           greatest(count(*) FILTER (NOT is_test) / (SELECT count(*) FROM split_features WHERE NOT is_test), 1e-4) AS p,
           greatest(count(*) FILTER (is_test) / (SELECT count(*) FROM split_features WHERE is_test), 1e-4) AS q
    FROM binned GROUP BY input_name, input_kind, bin
)
SELECT input_name, input_kind, sum((q - p) * ln(q / p)) AS stability_index, sum(unseen_rows)::BIGINT AS unseen_rows
FROM shares GROUP BY input_name, input_kind
