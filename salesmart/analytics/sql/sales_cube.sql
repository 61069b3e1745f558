SELECT cal_year, customer_region, category, customer_segment,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) AS transactions,
       count(DISTINCT customer_id) AS unique_customers
FROM {sales_wide}
GROUP BY CUBE (cal_year, customer_region, category, customer_segment)
HAVING (grouping(cal_year) = 1 OR cal_year IS NOT NULL)
   AND (grouping(customer_region) = 1 OR customer_region IS NOT NULL)
   AND (grouping(category) = 1 OR category IS NOT NULL)
   AND (grouping(customer_segment) = 1 OR customer_segment IS NOT NULL)
