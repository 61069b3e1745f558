WITH members(column_name, spelling, id, revenue, sale_id) AS (
    SELECT unnest(['city', 'customer_region', 'customer_segment']),
           unnest([city, customer_region, customer_segment]), customer_id, revenue, sale_id
    FROM dim_customer LEFT JOIN fact_sales USING (customer_id)
    UNION ALL
    SELECT unnest(['category', 'subcategory', 'brand']),
           unnest([category, subcategory, brand]), product_id, revenue, sale_id
    FROM dim_product LEFT JOIN fact_sales USING (product_id)
    UNION ALL
    SELECT unnest(['seller_region', 'seller_zone']),
           unnest([seller_region, seller_zone]), seller_id, revenue, sale_id
    FROM dim_seller LEFT JOIN fact_sales USING (seller_id)
), spellings AS (
    SELECT column_name, spelling, nfc_normalize(trim(spelling, ' ')) AS tidied,
           count(DISTINCT id) AS member_rows, count(sale_id) AS transactions,
           coalesce(sum(revenue), 0) AS total_revenue
    FROM members
    WHERE trim(spelling, ' ') <> ''
    GROUP BY column_name, spelling
)
SELECT column_name, spelling,
       first(tidied) OVER (
           PARTITION BY column_name, lower(tidied) ORDER BY member_rows DESC, spelling
       ) AS standard_label,
       member_rows, transactions, total_revenue
FROM spellings
