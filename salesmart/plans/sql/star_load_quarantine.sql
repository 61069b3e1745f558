WITH records(source_table, row_no, id, malformed, incomplete, is_loaded) AS (
    SELECT 'raw_customers', row_no, customer_id, malformed, incomplete,
           row_no IN (SELECT row_no FROM {loaded_customers})
    FROM {parsed_customers}
    UNION ALL
    SELECT 'raw_products', row_no, product_id, malformed, incomplete,
           row_no IN (SELECT row_no FROM {loaded_products})
    FROM {parsed_products}
    UNION ALL
    SELECT 'raw_sellers', row_no, seller_id, malformed, incomplete,
           row_no IN (SELECT row_no FROM {loaded_sellers})
    FROM {parsed_sellers}
    UNION ALL
    SELECT 'raw_calendar', row_no, date_id, malformed, incomplete,
           row_no IN (SELECT row_no FROM {loaded_dates})
    FROM {parsed_dates}
    UNION ALL
    SELECT 'raw_sales', row_no, sale_id, malformed, incomplete,
           row_no IN (SELECT row_no FROM {loaded_sales})
    FROM {parsed_sales}
)
SELECT source_table, row_no,
       CASE WHEN malformed THEN 'malformed'
            WHEN incomplete THEN 'missing_required'
            WHEN row_no > min(row_no) OVER (PARTITION BY source_table, id, malformed, incomplete)
                THEN 'duplicate_key'
            ELSE 'unknown_reference' END AS reason
FROM records
QUALIFY NOT is_loaded
