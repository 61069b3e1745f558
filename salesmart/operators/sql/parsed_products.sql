WITH typed AS (
    SELECT row_no,
        CASE WHEN regexp_full_match(product_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(product_id) AS BIGINT) END AS product_id,
        CASE WHEN length(product_name) BETWEEN 1 AND 100 THEN product_name END AS product_name,
        CASE WHEN length(category) BETWEEN 1 AND 50 THEN category END AS category,
        CASE WHEN length(subcategory) BETWEEN 1 AND 50 THEN subcategory END AS subcategory,
        CASE WHEN length(brand) BETWEEN 1 AND 50 THEN brand END AS brand,
        CASE WHEN regexp_full_match(unit_cost, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(unit_cost) AS DECIMAL(10,2)) END AS unit_cost,
        CASE WHEN regexp_full_match(list_price, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(list_price) AS DECIMAL(10,2)) END AS list_price
    FROM raw_products
)
SELECT t.*,
    (coalesce(r.product_id, '') <> '' AND t.product_id IS NULL)
        OR (coalesce(r.product_name, '') <> '' AND t.product_name IS NULL)
        OR (coalesce(r.category, '') <> '' AND t.category IS NULL)
        OR (coalesce(r.subcategory, '') <> '' AND t.subcategory IS NULL)
        OR (coalesce(r.brand, '') <> '' AND t.brand IS NULL)
        OR (coalesce(r.unit_cost, '') <> '' AND t.unit_cost IS NULL)
        OR (coalesce(r.list_price, '') <> '' AND t.list_price IS NULL) AS malformed,
    t.product_id IS NULL OR t.product_name IS NULL AS incomplete
FROM typed t JOIN raw_products r USING (row_no)
