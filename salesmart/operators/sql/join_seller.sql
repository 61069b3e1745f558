SELECT f.*,
       nullif(seller_name, '') AS seller_name,
       nullif(seller_region, '') AS seller_region,
       nullif(seller_zone, '') AS seller_zone
FROM fact_sales f LEFT JOIN dim_seller USING (seller_id)
