SELECT row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, category) AS position,
       category,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       avg(margin_pct) AS avg_margin_pct,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM {sales_wide}
WHERE category IS NOT NULL
GROUP BY category
ORDER BY position
