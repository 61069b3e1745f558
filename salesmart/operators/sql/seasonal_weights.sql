SELECT date_id, weight * 0.01 AS month_weight, weight / sum(weight) OVER () AS day_share
FROM (
    SELECT date_id,
           CASE WHEN cal_month > 0
                THEN [6, 5, 7, 7, 8, 7, 7, 8, 8, 9, 11, 12][cal_month] END AS weight
    FROM dim_date
)
