WITH weekdays AS (
    SELECT day_name, count(*) AS calendar_days
    FROM dim_date
    WHERE cal_date BETWEEN (SELECT min(cal_date) FROM {dated_sales})
                       AND (SELECT max(cal_date) FROM {dated_sales})
    GROUP BY ALL
)
SELECT customer_segment, day_name, count(*) AS transactions,
       coalesce(sum(revenue), 0) AS total_revenue, calendar_days,
       total_revenue / calendar_days AS revenue_per_day
FROM {sales_wide} s JOIN weekdays USING (day_name)
WHERE customer_segment IS NOT NULL
GROUP BY customer_segment, day_name, calendar_days
