SELECT week_start,
       row_number() OVER (PARTITION BY week_start
                          ORDER BY coalesce(sum(revenue), 0) DESC, product_id) AS position,
       product_id,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, date_trunc('week', changed_at)::DATE AS week_start FROM {new_sales})
WHERE product_id IS NOT NULL
GROUP BY week_start, product_id
QUALIFY position <= 10
