WITH planned AS (
    SELECT month(cal_date) AS month_no, count(*) AS calendar_days,
           sum([6, 5, 7, 7, 8, 7, 7, 8, 8, 9, 11, 12][month(cal_date)]) AS weight
    FROM dim_date
    WHERE cal_date BETWEEN (SELECT min(cal_date) FROM {dated_sales})
                       AND (SELECT max(cal_date) FROM {dated_sales})
    GROUP BY ALL
), sold AS (
    SELECT month(cal_date) AS month_no, count(*) AS sales FROM {dated_sales} GROUP BY ALL
)
SELECT month_no, calendar_days, coalesce(sales, 0) AS transactions,
       sum(sales) OVER () * weight / sum(weight) OVER () AS planned_transactions,
       transactions / planned_transactions AS attainment
FROM planned LEFT JOIN sold USING (month_no)
