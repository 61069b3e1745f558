WITH counts(source_table, column_name, rows_checked, null_rows, first_row_no) AS (
    SELECT 'raw_customers', 'customer_name', count(*),
           count(*) FILTER (coalesce(customer_name, '') = ''),
           min(row_no) FILTER (coalesce(customer_name, '') = '')
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', 'product_name', count(*),
           count(*) FILTER (coalesce(product_name, '') = ''),
           min(row_no) FILTER (coalesce(product_name, '') = '')
    FROM raw_products
    UNION ALL
    SELECT 'raw_sellers', 'seller_name', count(*),
           count(*) FILTER (coalesce(seller_name, '') = ''),
           min(row_no) FILTER (coalesce(seller_name, '') = '')
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_calendar', 'cal_date', count(*),
           count(*) FILTER (coalesce(cal_date, '') = ''),
           min(row_no) FILTER (coalesce(cal_date, '') = '')
    FROM raw_calendar
)
SELECT *, null_rows = 0 AS passed FROM counts
