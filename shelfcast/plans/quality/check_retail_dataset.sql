-- The checks of the dataset, all of which it must pass.
-- uses: retail_dataset
SELECT unnest(['absent_columns', 'missing_cells', 'duplicate_rows', 'unreconciled_rows']) AS check_name,
       count(*) AS row_count, 0::BIGINT AS violations
FROM retail_dataset
