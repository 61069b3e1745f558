SELECT 'overview' AS section, 1 AS position, 'all' AS label, total_revenue FROM {kpi_overview}
UNION ALL
SELECT 'year', row_number() OVER (ORDER BY cal_year), cal_year::VARCHAR, total_revenue
FROM {sales_by_year}
UNION ALL
SELECT 'products', position, product_id::VARCHAR, total_revenue
FROM {top_products} WHERE position <= 5
UNION ALL
SELECT 'sellers', position, seller_id::VARCHAR, total_revenue
FROM {top_sellers} WHERE position <= 5
UNION ALL
SELECT 'customers', position, customer_id::VARCHAR, total_revenue
FROM {top_customers} WHERE position <= 5
UNION ALL
SELECT 'region', position, customer_region::VARCHAR, total_revenue
FROM {sales_by_region}
UNION ALL
SELECT 'category', position, category::VARCHAR, total_revenue
FROM {sales_by_category}
UNION ALL
SELECT 'segment', position, customer_segment::VARCHAR, total_revenue
FROM {sales_by_segment}
