SELECT coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(cost), 0) AS total_cost,
       round_even((sum(margin_pct) * 100)::BIGINT / count(margin_pct), 0)::BIGINT
           * 0.01 AS avg_margin_pct,
       round_even((sum(revenue) * 100)::BIGINT / count(revenue), 0)::BIGINT * 0.01 AS avg_ticket,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) AS transactions,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS products_sold
FROM {sales_wide}
