SELECT coalesce(strftime(cal_date, '%Y-%m'), 'unknown') AS year_month,
       count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after,
       coalesce(sum(revenue) FILTER (side = 'before'), 0) AS revenue_before,
       coalesce(sum(revenue) FILTER (side = 'after'), 0) AS revenue_after,
       bool_or(sale_id IN (SELECT sale_id FROM sale_feed)) AS rewritten
FROM (
    SELECT 'before' AS side, sale_id, date_id, revenue FROM fact_sales
    UNION ALL
    SELECT 'after', sale_id, date_id, revenue FROM {sales_upsert}
) s LEFT JOIN dim_date USING (date_id)
GROUP BY year_month
