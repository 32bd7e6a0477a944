-- The 15 product names with the most units, with their English labels.
-- uses: retail_dataset
SELECT (row_number() OVER (ORDER BY qty DESC, product_name))::INT AS qty_rank, product_name, product_name_en, qty
FROM (SELECT product_name, sum(qty)::BIGINT AS qty FROM retail_dataset GROUP BY product_name)
LEFT JOIN product_labels USING (product_name)
QUALIFY qty_rank <= 15
