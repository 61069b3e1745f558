WITH counts(table_name, rows_read, rows_before, rows_loaded, ids) AS (
    SELECT 'dim_customer', (SELECT count(*) FROM raw_customers),
           count(b.customer_id), count(a.customer_id), count(*)
    FROM dim_customer b FULL JOIN {loaded_customers} a ON a.customer_id = b.customer_id
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM raw_products),
           count(b.product_id), count(a.product_id), count(*)
    FROM dim_product b FULL JOIN {loaded_products} a ON a.product_id = b.product_id
    UNION ALL
    SELECT 'dim_seller', (SELECT count(*) FROM raw_sellers),
           count(b.seller_id), count(a.seller_id), count(*)
    FROM dim_seller b FULL JOIN {loaded_sellers} a ON a.seller_id = b.seller_id
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM raw_calendar),
           count(b.date_id), count(a.date_id), count(*)
    FROM dim_date b FULL JOIN {loaded_dates} a ON a.date_id = b.date_id
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM raw_sales),
           count(b.sale_id), count(a.sale_id), count(*)
    FROM fact_sales b FULL JOIN {loaded_sales} a ON a.sale_id = b.sale_id
)
SELECT table_name, rows_before, rows_read, rows_loaded,
       rows_read - rows_loaded AS rows_quarantined,
       ids - rows_before AS ids_added,
       ids - rows_loaded AS ids_removed,
       if(table_name = 'fact_sales', (SELECT coalesce(sum(revenue), 0) FROM fact_sales), NULL)
           AS revenue_before,
       if(table_name = 'fact_sales', (SELECT coalesce(sum(revenue), 0) FROM {loaded_sales}), NULL)
           AS revenue_loaded,
       if(table_name = 'fact_sales',
          (SELECT coalesce(sum(revenue), 0)
           FROM {conform_sales} ANTI JOIN {loaded_sales} USING (row_no)),
          NULL) AS revenue_quarantined
FROM counts
