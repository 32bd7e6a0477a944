-- Volume, faults and delays of the raw feed per arrival day and store.
-- uses: dated_sales
SELECT received_at::DATE AS arrival_date, coalesce(store_id, '') AS store_id, count(*) AS row_count,
       count(*) FILTER (missing_cells > 0) AS incomplete_rows, count(*) - count(sales_date) AS bad_date_rows,
       count(*) FILTER (received_at::DATE - sales_date > 1) AS late_rows,
       max(received_at::DATE - sales_date)::INT AS max_delay_days
FROM dated_sales GROUP BY 1, 2
