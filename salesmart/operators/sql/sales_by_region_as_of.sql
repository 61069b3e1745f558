WITH states AS (
    SELECT customer_id, '-infinity'::TIMESTAMP AS changed_at, 0 AS event_id, customer_region
    FROM dim_customer
    UNION ALL
    SELECT customer_id, changed_at, event_id, customer_region FROM customer_feed
), credits AS (
    SELECT side, revenue,
           (SELECT customer_region FROM states c
            WHERE c.customer_id = s.customer_id AND (side = 'now' OR c.changed_at <= s.changed_at)
            ORDER BY c.changed_at DESC, c.event_id DESC LIMIT 1) AS customer_region
    FROM (SELECT *, unnest(['then', 'now']) AS side FROM {new_sales}) s
)
SELECT customer_region,
       count(*) FILTER (side = 'then') AS transactions_then,
       coalesce(sum(revenue) FILTER (side = 'then'), 0) AS revenue_then,
       count(*) FILTER (side = 'now') AS transactions_now,
       coalesce(sum(revenue) FILTER (side = 'now'), 0) AS revenue_now
FROM credits
WHERE customer_region <> ''
GROUP BY customer_region
