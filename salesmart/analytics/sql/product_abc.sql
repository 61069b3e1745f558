SELECT product_id, row_number() OVER ranking AS position, total_revenue,
       sum(total_revenue) OVER ranking AS running_revenue,
       CASE WHEN running_revenue - total_revenue < 0.80 * sum(total_revenue) OVER () THEN 'A'
            WHEN running_revenue - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(revenue) AS total_revenue FROM fact_sales GROUP BY ALL)
WHERE product_id IS NOT NULL AND total_revenue > 0
WINDOW ranking AS (ORDER BY total_revenue DESC, product_id)
