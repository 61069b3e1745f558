WITH states AS (
    SELECT customer_id, customer_region, customer_segment, NULL::TIMESTAMP AS valid_from
    FROM dim_customer
    UNION ALL
    SELECT customer_id, customer_region, customer_segment, changed_at FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY event_id DESC) = 1
), openings AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
         OR customer_region IS DISTINCT FROM lag(customer_region) OVER timeline
         OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER timeline
)
SELECT customer_id, row_number() OVER timeline AS version_no, customer_region, customer_segment,
       valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
