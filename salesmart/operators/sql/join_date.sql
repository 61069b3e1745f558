SELECT f.*,
       cal_date, cal_year, cal_quarter, cal_month, month_name, day_name, is_weekend
FROM fact_sales f LEFT JOIN dim_date USING (date_id)
