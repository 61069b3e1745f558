SELECT 'row_count' AS finding, count(*) AS amount, false AS is_warning FROM {sales_wide}
UNION ALL
SELECT 'column_count', 31, false
