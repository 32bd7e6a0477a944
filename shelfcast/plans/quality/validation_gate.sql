-- All input checks in order, for tables that have their columns.
-- uses: check_dates, check_primary_keys, check_foreign_keys, check_missing_values
-- uses: check_business_rules, check_join_cardinality, revenue_reconciliation
WITH checks (check_no, check_name, found) AS (
    SELECT 1, 'required_columns', 0
    UNION ALL SELECT 2, 'dates', sum(violations) FROM check_dates
    UNION ALL SELECT 3, 'primary_keys', sum(surplus_rows) FROM check_primary_keys
    UNION ALL SELECT 4, 'foreign_keys', count(*) FROM check_foreign_keys
    UNION ALL SELECT 5, 'missing_values', sum(violations) FROM check_missing_values
    UNION ALL SELECT 6, 'business_rules', sum(violations) FROM check_business_rules
    UNION ALL SELECT 7, 'join_cardinality', joined_rows - sales_rows FROM check_join_cardinality
    UNION ALL SELECT 8, 'revenue', coalesce(sum(failing_rows), 0) FROM revenue_reconciliation
)
SELECT check_no, check_name, found::BIGINT AS violations, found = 0 AS passed,
       check_no IS NOT DISTINCT FROM (SELECT min(check_no) FROM checks WHERE found > 0) AS stops_build
FROM checks
