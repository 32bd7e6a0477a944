-- What the left join of raw sales to the raw masters does to the row count, found by making that join.
WITH per_sale AS (
    SELECT count(*) AS weight,
           bool_or(p.product_id IS NULL OR t.store_id IS NULL OR m.promotion_id IS NULL) AS is_unmatched
    FROM (SELECT *, row_number() OVER () AS sale_no FROM sales_transaction) s
    LEFT JOIN product_master p ON p.product_id = s.product_id
    LEFT JOIN store_master t ON t.store_id = s.store_id
    LEFT JOIN promotion_master m ON m.promotion_id = s.promotion_id
    GROUP BY sale_no
)
SELECT count(*) AS sales_rows, coalesce(sum(weight), 0)::BIGINT AS joined_rows,
       count(*) FILTER (weight > 1) AS multiplied_rows, count(*) FILTER (is_unmatched) AS unmatched_rows,
       joined_rows = sales_rows AS passed
FROM per_sale
