SELECT 'negative_revenue' AS finding, count(*) AS amount, count(*) > 0 AS is_warning
FROM fact_sales
WHERE revenue < 0
