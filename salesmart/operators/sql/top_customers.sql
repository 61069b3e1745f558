SELECT row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, customer_id) AS position,
       customer_id, customer_name, customer_segment,
       coalesce(sum(revenue), 0) AS total_revenue,
       count(*) AS transactions
FROM {sales_wide}
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_segment IS NOT NULL
GROUP BY customer_id, customer_name, customer_segment
ORDER BY position
LIMIT 10
