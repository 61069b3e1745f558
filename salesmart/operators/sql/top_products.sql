SELECT row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, product_id) AS position,
       product_id, product_name, category,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM {sales_wide}
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, product_name, category
ORDER BY position
LIMIT 10
