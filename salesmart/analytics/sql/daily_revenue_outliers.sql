WITH sold AS (
    SELECT customer_region, cal_date, isodow(cal_date) AS weekday, sum(revenue) AS day_revenue
    FROM {sales_wide}
    WHERE customer_region IS NOT NULL AND cal_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(day_revenue::DECIMAL(24,4)) OVER (PARTITION BY customer_region, weekday)
                  AS median_revenue
    FROM sold
)
SELECT * EXCLUDE (weekday),
       median(abs(day_revenue - median_revenue)) OVER (PARTITION BY customer_region, weekday)
           AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(day_revenue - median_revenue) > 5 * median_deviation
