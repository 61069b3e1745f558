SELECT cal_year, category,
       row_number() OVER (PARTITION BY cal_year, category
                          ORDER BY coalesce(sum(revenue), 0) DESC, product_id) AS position,
       product_id, product_name,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM {sales_wide}
WHERE cal_year IS NOT NULL AND category IS NOT NULL AND product_name IS NOT NULL
GROUP BY cal_year, category, product_id, product_name
QUALIFY position <= 5
