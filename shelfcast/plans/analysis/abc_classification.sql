-- Products ranked by units, with cumulative share and class.
-- uses: retail_dataset
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS qty_rank, sum(qty) OVER best_first AS running, sum(qty) OVER () AS total
    FROM (SELECT product_id, category, sum(qty)::BIGINT AS qty FROM retail_dataset GROUP BY ALL)
    WINDOW best_first AS (ORDER BY qty DESC, product_id)
)
SELECT product_id, category, qty, qty_rank, 100 * running / nullif(total, 0) AS cumulative_share_percent,
       CASE WHEN 100 * (running - qty) < 80 * total THEN 'A'
            WHEN 100 * (running - qty) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
