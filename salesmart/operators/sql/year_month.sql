SELECT sale_id, cal_date, year_month FROM {sales_wide}
