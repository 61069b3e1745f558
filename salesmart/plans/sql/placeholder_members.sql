WITH live AS (
    SELECT DISTINCT * FROM sale_feed WHERE event_kind <> 'void'
), mentions(table_name, member_id, changed_at) AS (
    SELECT 'dim_customer', customer_id, changed_at
    FROM live ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'dim_product', product_id, changed_at FROM live ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'dim_seller', seller_id, changed_at FROM live ANTI JOIN dim_seller USING (seller_id)
)
SELECT table_name, member_id, count(*) AS event_count, min(changed_at) AS first_seen_at
FROM mentions
WHERE member_id IS NOT NULL
GROUP BY ALL
