-- The totals of all uploaded sales records, per store id as written.
-- uses: load_sales_files
SELECT coalesce(r.store_id, '') AS store_id, count(DISTINCT file_id) AS file_count, count(*) AS record_count,
       count(*) FILTER (date IS NULL OR r.store_id IS NULL OR product_id IS NULL OR promotion_id IS NULL
                        OR r.qty IS NULL OR revenue IS NULL) AS incomplete_records,
       coalesce(sum(r.qty), 0)::BIGINT AS qty, max(date) AS last_date
FROM load_sales_files r GROUP BY r.store_id
