WITH typed AS (
    SELECT row_no,
        CASE WHEN regexp_full_match(sale_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(sale_id) AS BIGINT) END AS sale_id,
        CASE WHEN regexp_full_match(date_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(date_id) AS BIGINT) END AS date_id,
        CASE WHEN regexp_full_match(customer_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(customer_id) AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(product_id) AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(seller_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(seller_id) AS BIGINT) END AS seller_id,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(quantity) AS INT) END AS quantity,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
        CASE WHEN regexp_full_match(discount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(discount) AS DECIMAL(5,2)) END AS discount,
        CASE WHEN regexp_full_match(cost, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(cost) AS DECIMAL(10,2)) END AS cost,
        CASE WHEN regexp_full_match(revenue, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(revenue) AS DECIMAL(10,2)) END AS revenue,
        CASE WHEN regexp_full_match(profit, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(profit) AS DECIMAL(10,2)) END AS profit
    FROM raw_sales
)
SELECT t.*,
    (coalesce(r.sale_id, '') <> '' AND t.sale_id IS NULL)
        OR (coalesce(r.date_id, '') <> '' AND t.date_id IS NULL)
        OR (coalesce(r.customer_id, '') <> '' AND t.customer_id IS NULL)
        OR (coalesce(r.product_id, '') <> '' AND t.product_id IS NULL)
        OR (coalesce(r.seller_id, '') <> '' AND t.seller_id IS NULL)
        OR (coalesce(r.quantity, '') <> '' AND t.quantity IS NULL)
        OR (coalesce(r.unit_price, '') <> '' AND t.unit_price IS NULL)
        OR (coalesce(r.discount, '') <> '' AND t.discount IS NULL)
        OR (coalesce(r.cost, '') <> '' AND t.cost IS NULL)
        OR (coalesce(r.revenue, '') <> '' AND t.revenue IS NULL)
        OR (coalesce(r.profit, '') <> '' AND t.profit IS NULL) AS malformed,
    t.sale_id IS NULL AS incomplete
FROM typed t JOIN raw_sales r USING (row_no)
