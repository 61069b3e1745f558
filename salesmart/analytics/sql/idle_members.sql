WITH sold AS {dated_sales}, members(table_name, member_id, last_sale_date) AS (
    SELECT 'dim_customer', customer_id, max(cal_date)
    FROM dim_customer LEFT JOIN sold USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'dim_product', product_id, max(cal_date)
    FROM dim_product LEFT JOIN sold USING (product_id) GROUP BY product_id
    UNION ALL
    SELECT 'dim_seller', seller_id, max(cal_date)
    FROM dim_seller LEFT JOIN sold USING (seller_id) GROUP BY seller_id
)
SELECT *
FROM (SELECT *, (SELECT max(cal_date) FROM sold) - last_sale_date AS idle_days FROM members)
WHERE last_sale_date IS NULL OR idle_days >= 180
