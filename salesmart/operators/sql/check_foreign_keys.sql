WITH orphans(column_name, missing_id, row_no) AS (
    SELECT 'customer_id', customer_id, row_no
    FROM {parsed_sales} s ANTI JOIN {parsed_customers} d USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id, row_no
    FROM {parsed_sales} s ANTI JOIN {parsed_products} d USING (product_id)
    UNION ALL
    SELECT 'seller_id', seller_id, row_no
    FROM {parsed_sales} s ANTI JOIN {parsed_sellers} d USING (seller_id)
    UNION ALL
    SELECT 'date_id', date_id, row_no
    FROM {parsed_sales} s ANTI JOIN {parsed_dates} d USING (date_id)
)
SELECT column_name, missing_id, count(*) AS row_count, min(row_no) AS first_row_no
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
