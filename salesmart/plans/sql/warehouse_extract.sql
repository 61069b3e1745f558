WITH totals(table_name, row_count, filled_values, lowest_id, highest_id) AS (
    SELECT 'dim_customer', count(*),
           (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_customer) ON *)),
           min(customer_id), max(customer_id)
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*),
           (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_product) ON *)),
           min(product_id), max(product_id)
    FROM dim_product
    UNION ALL
    SELECT 'dim_seller', count(*),
           (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_seller) ON *)),
           min(seller_id), max(seller_id)
    FROM dim_seller
    UNION ALL
    SELECT 'dim_date', count(*),
           (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_date) ON *)),
           min(date_id), max(date_id)
    FROM dim_date
    UNION ALL
    SELECT 'fact_sales', count(*),
           (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fact_sales) ON *)),
           min(sale_id), max(sale_id)
    FROM fact_sales
)
SELECT * FROM totals
