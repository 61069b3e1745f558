WITH ids(source_table, id, row_no) AS (
    SELECT 'raw_customers', customer_id, row_no FROM {parsed_customers}
    UNION ALL
    SELECT 'raw_products', product_id, row_no FROM {parsed_products}
    UNION ALL
    SELECT 'raw_sellers', seller_id, row_no FROM {parsed_sellers}
    UNION ALL
    SELECT 'raw_calendar', date_id, row_no FROM {parsed_dates}
    UNION ALL
    SELECT 'raw_sales', sale_id, row_no FROM {parsed_sales}
)
SELECT source_table, coalesce(id::VARCHAR, 'missing') AS key_value,
       count(*) AS row_count, min(row_no) AS first_row_no
FROM ids
GROUP BY source_table, id
HAVING count(*) > 1 OR id IS NULL
