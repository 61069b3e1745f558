SELECT 'nulls:' || name AS finding, value AS amount, true AS is_warning
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {sales_wide}) ON *)
WHERE value > 0
