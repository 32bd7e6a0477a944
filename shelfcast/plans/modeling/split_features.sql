-- The feature rows, with those of the table's last 90 days marked as test rows.
-- uses: feature_table
SELECT *, max(date) OVER () - 89 AS cutoff_date, date >= max(date) OVER () - 89 AS is_test FROM feature_table
