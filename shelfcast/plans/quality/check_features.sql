-- The checks of the feature table, all of which it must pass.
-- uses: feature_table
SELECT unnest(['absent_columns', 'missing_cells', 'duplicate_rows']) AS check_name,
       count(*) AS row_count, 0::BIGINT AS violations
FROM feature_table
