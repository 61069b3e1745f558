WITH listing(table_name, row_count, primary_key, column_count, foreign_keys) AS (
    SELECT 'dim_customer', count(*), 'customer_id', 8, 0 FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), 'product_id', 7, 0 FROM dim_product
    UNION ALL
    SELECT 'dim_seller', count(*), 'seller_id', 6, 0 FROM dim_seller
    UNION ALL
    SELECT 'dim_date', count(*), 'date_id', 9, 0 FROM dim_date
    UNION ALL
    SELECT 'fact_sales', count(*), 'sale_id', 11, 4 FROM fact_sales
)
SELECT * FROM listing
