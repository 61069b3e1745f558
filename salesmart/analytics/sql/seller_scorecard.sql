SELECT cal_year, seller_id, seller_region,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       count(*) AS transactions,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (customer_region <> seller_region) AS outside_region_sales,
       rank() OVER (PARTITION BY cal_year, seller_region ORDER BY total_revenue DESC) AS region_rank
FROM {sales_wide}
WHERE cal_year IS NOT NULL AND seller_region IS NOT NULL
GROUP BY cal_year, seller_id, seller_region
