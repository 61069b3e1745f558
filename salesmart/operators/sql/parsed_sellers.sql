WITH typed AS (
    SELECT row_no,
        CASE WHEN regexp_full_match(seller_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(seller_id) AS BIGINT) END AS seller_id,
        CASE WHEN length(seller_name) BETWEEN 1 AND 100 THEN seller_name END AS seller_name,
        CASE WHEN length(email) BETWEEN 1 AND 100 THEN email END AS email,
        CASE WHEN length(seller_region) BETWEEN 1 AND 50 THEN seller_region END AS seller_region,
        CASE WHEN length(seller_zone) BETWEEN 1 AND 50 THEN seller_zone END AS seller_zone,
        CASE WHEN regexp_full_match(hired_on, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND hired_on NOT LIKE '%0000-%'
            THEN try_cast(trim(hired_on) AS DATE) END AS hired_on
    FROM raw_sellers
)
SELECT t.*,
    (coalesce(r.seller_id, '') <> '' AND t.seller_id IS NULL)
        OR (coalesce(r.seller_name, '') <> '' AND t.seller_name IS NULL)
        OR (coalesce(r.email, '') <> '' AND t.email IS NULL)
        OR (coalesce(r.seller_region, '') <> '' AND t.seller_region IS NULL)
        OR (coalesce(r.seller_zone, '') <> '' AND t.seller_zone IS NULL)
        OR (coalesce(r.hired_on, '') <> '' AND t.hired_on IS NULL) AS malformed,
    t.seller_id IS NULL OR t.seller_name IS NULL AS incomplete
FROM typed t JOIN raw_sellers r USING (row_no)
