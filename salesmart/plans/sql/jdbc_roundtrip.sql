SELECT f.*, customer_name, product_name, seller_name, cal_date, is_weekend
FROM fact_sales f
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_date USING (date_id)
