WITH bought AS (
    SELECT *, cal_date - lag(cal_date) OVER (PARTITION BY customer_id ORDER BY cal_date) AS gap,
           max(cal_date) OVER () AS latest
    FROM (SELECT DISTINCT customer_id, cal_date FROM {dated_sales} WHERE customer_id IS NOT NULL)
)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap, max(gap) AS longest_gap,
       max(latest) - max(cal_date) AS silent_days, silent_days > longest_gap AS is_overdue
FROM bought
GROUP BY customer_id
HAVING count(*) > 1
