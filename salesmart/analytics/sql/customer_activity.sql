SELECT customer_id,
       max(max(cal_date)) OVER () - max(cal_date) AS recency_days,
       count(*) AS transactions,
       coalesce(sum(revenue), 0) AS total_revenue
FROM {dated_sales}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
