SELECT event_id, sale_id, revenue,
       nullif(customer_region, '') AS customer_region,
       nullif(category, '') AS category,
       nullif(seller_name, '') AS seller_name,
       strftime(cal_date, '%Y-%m') AS year_month,
       round_even((profit * 100)::BIGINT * 10000 / nullif((revenue * 100)::BIGINT, 0), 0)::BIGINT
           * 0.01 AS margin_pct,
       coalesce(discount > 0, false) AS had_discount
FROM {new_sales} s
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_date USING (date_id)
