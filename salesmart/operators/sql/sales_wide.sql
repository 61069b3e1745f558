SELECT f.*,
       nullif(customer_name, '') AS customer_name,
       nullif(customer_region, '') AS customer_region,
       nullif(customer_segment, '') AS customer_segment,
       nullif(product_name, '') AS product_name,
       nullif(category, '') AS category,
       nullif(subcategory, '') AS subcategory,
       nullif(brand, '') AS brand,
       nullif(seller_name, '') AS seller_name,
       nullif(seller_region, '') AS seller_region,
       nullif(seller_zone, '') AS seller_zone,
       cal_date, cal_year, cal_quarter, cal_month, month_name, day_name, is_weekend,
       round_even((profit * 100)::BIGINT * 10000 / nullif((revenue * 100)::BIGINT, 0), 0)::BIGINT
           * 0.01 AS margin_pct,
       coalesce(discount > 0, false) AS had_discount,
       strftime(cal_date, '%Y-%m') AS year_month
FROM fact_sales f
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_date USING (date_id)
