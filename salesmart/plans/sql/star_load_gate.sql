WITH audit(position, table_name, rows_read, bad_rows, rows_before) AS (
    SELECT 1, 'dim_customer', count(*), count(*) FILTER (is_bad),
           (SELECT count(*) FROM dim_customer)
    FROM (SELECT NOT is_sound OR count(*) OVER (PARTITION BY customer_id) > 1 AS is_bad
          FROM {conform_customers} r)
    UNION ALL
    SELECT 2, 'dim_product', count(*), count(*) FILTER (is_bad), (SELECT count(*) FROM dim_product)
    FROM (SELECT NOT is_sound OR count(*) OVER (PARTITION BY product_id) > 1 AS is_bad
          FROM {conform_products} r)
    UNION ALL
    SELECT 3, 'dim_seller', count(*), count(*) FILTER (is_bad), (SELECT count(*) FROM dim_seller)
    FROM (SELECT NOT is_sound OR count(*) OVER (PARTITION BY seller_id) > 1 AS is_bad
          FROM {conform_sellers} r)
    UNION ALL
    SELECT 4, 'dim_date', count(*), count(*) FILTER (is_bad), (SELECT count(*) FROM dim_date)
    FROM (SELECT NOT is_sound OR count(*) OVER (PARTITION BY date_id) > 1 AS is_bad
          FROM {conform_dates} r)
    UNION ALL
    SELECT 5, 'fact_sales', count(*), count(*) FILTER (is_bad), (SELECT count(*) FROM fact_sales)
    FROM (SELECT NOT is_sound OR count(*) OVER (PARTITION BY sale_id) > 1
                 OR (customer_id IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM {parsed_customers} d WHERE d.customer_id = r.customer_id))
                 OR (product_id IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM {parsed_products} d WHERE d.product_id = r.product_id))
                 OR (seller_id IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM {parsed_sellers} d WHERE d.seller_id = r.seller_id))
                 OR (date_id IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM {parsed_dates} d WHERE d.date_id = r.date_id)) AS is_bad
          FROM {conform_sales} r)
)
SELECT position, table_name, rows_read, bad_rows,
       CASE WHEN sum(bad_rows) OVER (ORDER BY position) > bad_rows THEN 'skipped'
            WHEN bad_rows > 0 THEN 'rejected'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', rows_read, rows_before) AS rows_after
FROM audit
