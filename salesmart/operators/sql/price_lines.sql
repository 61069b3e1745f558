SELECT sale_id,
       round_even((quantity::DECIMAL(20,0) * list_price * (1 - discount) * 10000)::BIGINT / 100,
                  0)::BIGINT * 0.01 AS new_revenue,
       quantity::DECIMAL(20,0) * unit_cost AS new_cost,
       new_revenue - new_cost AS new_profit,
       new_revenue - revenue AS revenue_change
FROM fact_sales LEFT JOIN dim_product USING (product_id)
