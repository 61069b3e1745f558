WITH sold AS (
    SELECT *, date_trunc('month', min(cal_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM {dated_sales}
    WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sold GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, cal_date) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(revenue), 0) AS total_revenue
FROM sold JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
