SELECT category,
       CASE WHEN discount IS NULL OR discount <= 0 THEN 'none'
            WHEN discount <= 0.05 THEN 'to_5'
            WHEN discount <= 0.10 THEN 'to_10'
            WHEN discount <= 0.20 THEN 'to_20'
            ELSE 'over_20' END AS band,
       count(*) AS transactions,
       count(*) FILTER (profit < 0) AS loss_sales,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       avg(margin_pct) AS avg_margin_pct
FROM {sales_wide}
WHERE category IS NOT NULL
GROUP BY category, band
