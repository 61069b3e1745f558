SELECT year_month,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) AS transactions
FROM {sales_wide}
WHERE year_month IS NOT NULL
GROUP BY year_month
ORDER BY year_month
