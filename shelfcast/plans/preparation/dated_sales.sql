-- The raw sales rows with their date, null unless it is real and written exactly yyyy-MM-dd, and their missing cells.
SELECT *,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS sales_date,
       6 - list_count([nullif(date, ''), nullif(store_id, ''), nullif(product_id, ''), nullif(promotion_id, '')])
         - list_count([qty::DOUBLE, if(revenue::VARCHAR LIKE '%nan', NULL, revenue)]) AS missing_cells
FROM sales_transaction
