WITH sold AS (
    SELECT category, cal_date, sum(revenue) AS revenue
    FROM {sales_wide}
    WHERE category IS NOT NULL AND cal_date IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY) AS every_day FROM sold
), grid AS (
    SELECT category, unnest((SELECT every_day FROM span))::DATE AS cal_date
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT category, cal_date, coalesce(revenue, 0) AS day_revenue,
       sum(day_revenue) OVER (series ROWS 6 PRECEDING) AS revenue_7d,
       sum(day_revenue) OVER (series ROWS 29 PRECEDING) AS revenue_30d,
       sum(day_revenue) OVER series AS running_revenue
FROM grid LEFT JOIN sold USING (category, cal_date)
WINDOW series AS (PARTITION BY category ORDER BY cal_date)
