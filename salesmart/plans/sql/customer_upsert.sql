WITH merged AS (
    SELECT * FROM dim_customer ANTI JOIN customer_feed USING (customer_id)
    UNION ALL
    SELECT * EXCLUDE (event_id, changed_at, received_at) FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, event_id DESC) = 1
), differing AS (
    SELECT * FROM merged EXCEPT SELECT * FROM dim_customer
)
SELECT *,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM differing) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged
