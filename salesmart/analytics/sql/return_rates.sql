WITH involved(table_name, member_id, quantity, revenue) AS (
    SELECT 'dim_customer', customer_id, quantity, revenue FROM fact_sales
    UNION ALL SELECT 'dim_product', product_id, quantity, revenue FROM fact_sales
    UNION ALL SELECT 'dim_seller', seller_id, quantity, revenue FROM fact_sales
)
SELECT table_name, member_id,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       -sum(quantity) FILTER (quantity < 0)::BIGINT AS units_returned,
       coalesce(-sum(revenue) FILTER (quantity < 0), 0) AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM involved
WHERE member_id IS NOT NULL
GROUP BY table_name, member_id
HAVING units_returned > 0
