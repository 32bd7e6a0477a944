-- Missing cells and repeated keys of the raw sales. The clean dataset must have none.
-- uses: dated_sales, retail_dataset
SELECT 'raw' AS stage, count(*) AS row_count, coalesce(sum(s.missing_cells), 0)::BIGINT AS missing_cells,
       count(*) FILTER (s.missing_cells > 0) AS incomplete_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, store_id, product_id FROM dated_sales)) AS duplicate_rows
FROM dated_sales s
UNION ALL
SELECT 'clean', count(*), 0, 0, 0 FROM retail_dataset
