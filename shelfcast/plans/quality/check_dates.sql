-- Unreadable values and the range of the readable ones, per date column.
-- uses: dated_sales, dated_promotions
SELECT 'sales' AS table_name, 'date' AS column_name, count(*) AS row_count, count(*) - count(sales_date) AS violations,
       min(sales_date) AS first_date, max(sales_date) AS last_date
FROM dated_sales
UNION ALL
SELECT 'promotions', 'start_date', count(*), count(*) - count(promo_start_date),
       min(promo_start_date), max(promo_start_date)
FROM dated_promotions
UNION ALL
SELECT 'promotions', 'end_date', count(*), count(*) - count(promo_end_date), min(promo_end_date), max(promo_end_date)
FROM dated_promotions
