WITH typed AS (
    SELECT row_no,
        CASE WHEN regexp_full_match(customer_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(customer_id) AS BIGINT) END AS customer_id,
        CASE WHEN length(customer_name) BETWEEN 1 AND 100 THEN customer_name END AS customer_name,
        CASE WHEN length(email) BETWEEN 1 AND 100 THEN email END AS email,
        CASE WHEN length(phone) BETWEEN 1 AND 20 THEN phone END AS phone,
        CASE WHEN length(city) BETWEEN 1 AND 50 THEN city END AS city,
        CASE WHEN length(customer_region) BETWEEN 1 AND 50
            THEN customer_region END AS customer_region,
        CASE WHEN length(customer_segment) BETWEEN 1 AND 30
            THEN customer_segment END AS customer_segment,
        CASE WHEN regexp_full_match(registered_on, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND registered_on NOT LIKE '%0000-%'
            THEN try_cast(trim(registered_on) AS DATE) END AS registered_on
    FROM raw_customers
)
SELECT t.*,
    (coalesce(r.customer_id, '') <> '' AND t.customer_id IS NULL)
        OR (coalesce(r.customer_name, '') <> '' AND t.customer_name IS NULL)
        OR (coalesce(r.email, '') <> '' AND t.email IS NULL)
        OR (coalesce(r.phone, '') <> '' AND t.phone IS NULL)
        OR (coalesce(r.city, '') <> '' AND t.city IS NULL)
        OR (coalesce(r.customer_region, '') <> '' AND t.customer_region IS NULL)
        OR (coalesce(r.customer_segment, '') <> '' AND t.customer_segment IS NULL)
        OR (coalesce(r.registered_on, '') <> '' AND t.registered_on IS NULL) AS malformed,
    t.customer_id IS NULL OR t.customer_name IS NULL AS incomplete
FROM typed t JOIN raw_customers r USING (row_no)
