-- The raw sales rows that the dataset leaves out.
-- uses: screened_sales
SELECT date, store_id, product_id, promotion_id, qty, revenue, received_at, reason
FROM screened_sales WHERE reason IS NOT NULL
