WITH audit(position, table_name, given_rows, revenue, bad_rows) AS (
    SELECT 1, 'dim_customer', count(*), NULL,
           count(*) FILTER (customer_name = ''
               OR length(customer_name) > 100
               OR length(email) > 100
               OR length(phone) > 20
               OR length(city) > 50
               OR length(customer_region) > 50
               OR length(customer_segment) > 30)
    FROM dim_customer
    UNION ALL
    SELECT 2, 'dim_product', count(*), NULL,
           count(*) FILTER (product_name = ''
               OR length(product_name) > 100
               OR length(category) > 50
               OR length(subcategory) > 50
               OR length(brand) > 50)
    FROM dim_product
    UNION ALL
    SELECT 3, 'dim_seller', count(*), NULL,
           count(*) FILTER (seller_name = ''
               OR length(seller_name) > 100
               OR length(email) > 100
               OR length(seller_region) > 50
               OR length(seller_zone) > 50)
    FROM dim_seller
    UNION ALL
    SELECT 4, 'dim_date', count(*), NULL,
           count(*) FILTER (length(month_name) > 20
               OR length(day_name) > 20)
    FROM dim_date
    UNION ALL
    SELECT 5, 'fact_sales', count(*), coalesce(sum(revenue), 0),
           count(*) FILTER ((date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date))
               OR (customer_id IS NOT NULL
                   AND customer_id NOT IN (SELECT customer_id FROM dim_customer))
               OR (product_id IS NOT NULL
                   AND product_id NOT IN (SELECT product_id FROM dim_product))
               OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller)))
    FROM fact_sales
)
SELECT position, table_name,
       CASE WHEN sum(bad_rows) OVER (ORDER BY position) > bad_rows THEN 'skipped'
            WHEN bad_rows > 0 THEN 'rejected'
            ELSE 'loaded' END AS status,
       given_rows * (status = 'loaded')::INT AS row_count,
       revenue * (status = 'loaded')::INT AS total_revenue
FROM audit
