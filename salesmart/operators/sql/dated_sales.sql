SELECT f.*, cal_date FROM fact_sales f JOIN dim_date USING (date_id)
