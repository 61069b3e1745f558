SELECT f.*,
       nullif(product_name, '') AS product_name,
       nullif(category, '') AS category,
       nullif(subcategory, '') AS subcategory,
       nullif(brand, '') AS brand
FROM fact_sales f LEFT JOIN dim_product USING (product_id)
