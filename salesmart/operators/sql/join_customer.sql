SELECT f.*,
       nullif(customer_name, '') AS customer_name,
       nullif(customer_region, '') AS customer_region,
       nullif(customer_segment, '') AS customer_segment
FROM fact_sales f LEFT JOIN dim_customer USING (customer_id)
