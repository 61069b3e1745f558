WITH sold AS (
    SELECT date_trunc('month', cal_date) AS first_day, sum(revenue) AS revenue
    FROM {dated_sales}
    GROUP BY ALL
), series AS (
    SELECT first_day, coalesce(revenue, 0) AS total_revenue
    FROM (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))
                     AS first_day
          FROM sold) s
    LEFT JOIN sold USING (first_day)
)
SELECT strftime(s.first_day, '%Y-%m') AS year_month, s.total_revenue,
       sum(s.total_revenue) OVER (PARTITION BY year(s.first_day) ORDER BY s.first_day)
           AS ytd_revenue,
       (s.total_revenue - m.total_revenue) / m.total_revenue AS mom_growth,
       (s.total_revenue - y.total_revenue) / y.total_revenue AS yoy_growth
FROM series s
LEFT JOIN series m ON m.first_day = s.first_day - INTERVAL 1 MONTH AND m.total_revenue > 0
LEFT JOIN series y ON y.first_day = s.first_day - INTERVAL 1 YEAR AND y.total_revenue > 0
