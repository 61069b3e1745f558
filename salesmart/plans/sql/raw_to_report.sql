SELECT strftime(cal_date, '%Y-%m') AS year_month,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) AS transactions
FROM {loaded_sales} s JOIN {loaded_dates} d USING (date_id)
GROUP BY year_month
