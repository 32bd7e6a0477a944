-- The winner of each key among the dataset and the valid uploaded rows, compared with the dataset's row.
-- uses: screened_sales, retail_dataset, load_sales_files
WITH candidates AS (
    SELECT sales_date AS date, store_id, product_id, promotion_id, qty, revenue, received_at
    FROM screened_sales WHERE reason IS NULL
    UNION ALL
    SELECT u.date, u.store_id, u.product_id, u.promotion_id, qty, revenue, uploaded_at
    FROM load_sales_files u JOIN csv_uploads USING (file_id)
    JOIN checked_masters p ON p.product_id = u.product_id AND p.status = 'usable'
    JOIN checked_masters t ON t.store_id = u.store_id AND t.status = 'usable'
    JOIN checked_masters m ON m.promotion_id = u.promotion_id AND m.status = 'usable'
    WHERE u.date IS NOT NULL AND qty >= 0 AND revenue >= 0 AND abs(round_even(
        (revenue - round_even(qty * p.unit_price * (1 - m.discount_percent / 100) * 100, 0) / 100) * 100, 0)) <= 1
)
SELECT date, store_id, product_id, c.promotion_id, c.qty, c.revenue,
       CASE WHEN d.qty IS NULL THEN 'inserted'
            WHEN c.promotion_id = d.promotion_id AND c.qty = d.qty AND c.revenue = d.revenue THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM candidates c LEFT JOIN retail_dataset d USING (date, store_id, product_id)
QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id
                           ORDER BY received_at DESC, c.qty DESC, c.revenue DESC, c.promotion_id DESC) = 1
