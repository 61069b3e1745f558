WITH layout(table_name, column_name, position, data_type, is_required, refers_to) AS (VALUES
    ('dim_customer', 'customer_id', 1, 'bigint', true, NULL),
    ('dim_customer', 'customer_name', 2, 'string', true, NULL),
    ('dim_customer', 'email', 3, 'string', false, NULL),
    ('dim_customer', 'phone', 4, 'string', false, NULL),
    ('dim_customer', 'city', 5, 'string', false, NULL),
    ('dim_customer', 'customer_region', 6, 'string', false, NULL),
    ('dim_customer', 'customer_segment', 7, 'string', false, NULL),
    ('dim_customer', 'registered_on', 8, 'date', false, NULL),
    ('dim_product', 'product_id', 1, 'bigint', true, NULL),
    ('dim_product', 'product_name', 2, 'string', true, NULL),
    ('dim_product', 'category', 3, 'string', false, NULL),
    ('dim_product', 'subcategory', 4, 'string', false, NULL),
    ('dim_product', 'brand', 5, 'string', false, NULL),
    ('dim_product', 'unit_cost', 6, 'decimal(10,2)', false, NULL),
    ('dim_product', 'list_price', 7, 'decimal(10,2)', false, NULL),
    ('dim_seller', 'seller_id', 1, 'bigint', true, NULL),
    ('dim_seller', 'seller_name', 2, 'string', true, NULL),
    ('dim_seller', 'email', 3, 'string', false, NULL),
    ('dim_seller', 'seller_region', 4, 'string', false, NULL),
    ('dim_seller', 'seller_zone', 5, 'string', false, NULL),
    ('dim_seller', 'hired_on', 6, 'date', false, NULL),
    ('dim_date', 'date_id', 1, 'bigint', true, NULL),
    ('dim_date', 'cal_date', 2, 'date', true, NULL),
    ('dim_date', 'cal_year', 3, 'int', false, NULL),
    ('dim_date', 'cal_quarter', 4, 'int', false, NULL),
    ('dim_date', 'cal_month', 5, 'int', false, NULL),
    ('dim_date', 'month_name', 6, 'string', false, NULL),
    ('dim_date', 'iso_week', 7, 'int', false, NULL),
    ('dim_date', 'day_name', 8, 'string', false, NULL),
    ('dim_date', 'is_weekend', 9, 'boolean', false, NULL),
    ('fact_sales', 'sale_id', 1, 'bigint', true, NULL),
    ('fact_sales', 'date_id', 2, 'bigint', false, 'dim_date'),
    ('fact_sales', 'customer_id', 3, 'bigint', false, 'dim_customer'),
    ('fact_sales', 'product_id', 4, 'bigint', false, 'dim_product'),
    ('fact_sales', 'seller_id', 5, 'bigint', false, 'dim_seller'),
    ('fact_sales', 'quantity', 6, 'int', false, NULL),
    ('fact_sales', 'unit_price', 7, 'decimal(10,2)', false, NULL),
    ('fact_sales', 'discount', 8, 'decimal(5,2)', false, NULL),
    ('fact_sales', 'cost', 9, 'decimal(10,2)', false, NULL),
    ('fact_sales', 'revenue', 10, 'decimal(10,2)', false, NULL),
    ('fact_sales', 'profit', 11, 'decimal(10,2)', false, NULL)
)
SELECT table_name, column_name, position, data_type, position = 1 AS is_primary_key,
       is_required, refers_to,
       if(table_name = 'dim_customer', (SELECT count(*) FROM dim_customer), 0) AS row_count
FROM layout
