WITH sold AS (
    SELECT product_id, year(cal_date) AS sale_year, quarter(cal_date) AS sale_quarter,
           sum(revenue) AS revenue, sum(quantity) AS units
    FROM {dated_sales}
    WHERE product_id IS NOT NULL AND revenue IS NOT NULL AND quantity > 0
    GROUP BY ALL
), compared AS (
    SELECT sale_year, sale_quarter, b.revenue AS earlier, n.revenue AS later,
           round_even((n.units - b.units) * (b.revenue * 100)::HUGEINT / b.units, 0)::BIGINT
               * 0.01 AS volume
    FROM sold n
    FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM sold) b
        USING (product_id, sale_year, sale_quarter)
)
SELECT sale_year, sale_quarter, sum(earlier) AS revenue_before,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(later - earlier - volume), 0) AS price_effect,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS gained_revenue,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) AS lost_revenue,
       sum(later) AS revenue_now
FROM compared
GROUP BY sale_year, sale_quarter
HAVING count(earlier) > 0 AND count(later) > 0
