WITH paused AS (
    SELECT *,
           changed_at - lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS pause
    FROM {new_sales}
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY changed_at) AS visit
    FROM paused
)
SELECT customer_id, min(changed_at) AS visit_start, max(changed_at) AS visit_end,
       count(*) AS transactions, coalesce(sum(revenue), 0) AS total_revenue
FROM numbered
GROUP BY customer_id, visit
