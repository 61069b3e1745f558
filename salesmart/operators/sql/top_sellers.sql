SELECT row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, seller_id) AS position,
       seller_id, seller_name, seller_region,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       count(*) AS transactions
FROM {sales_wide}
WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL AND seller_region IS NOT NULL
GROUP BY seller_id, seller_name, seller_region
ORDER BY position
LIMIT 10
