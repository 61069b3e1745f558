SELECT received_at::DATE AS received_date, count(*) AS deliveries,
       count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT event_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_events,
       count(DISTINCT event_id) FILTER (revenue < 0) AS negative_revenue,
       count(DISTINCT event_id) FILTER (quantity <= 0) AS nonpositive_quantity,
       count(DISTINCT event_id) FILTER (f.customer_id IS NOT NULL AND c.customer_id IS NULL)
           AS unknown_customer,
       count(DISTINCT event_id) FILTER (f.product_id IS NOT NULL AND p.product_id IS NULL)
           AS unknown_product
FROM sale_feed f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
GROUP BY received_date
