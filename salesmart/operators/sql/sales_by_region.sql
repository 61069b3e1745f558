SELECT row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, customer_region) AS position,
       customer_region,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       count(*) AS transactions
FROM {sales_wide}
WHERE customer_region IS NOT NULL
GROUP BY customer_region
ORDER BY position
