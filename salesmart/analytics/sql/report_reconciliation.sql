WITH wide AS {sales_wide}, covered(breakdown, covered_rows, revenue) AS (
    SELECT 'month', count(*), sum(revenue) FROM wide
    WHERE cal_date IS NOT NULL
    UNION ALL
    SELECT 'year', count(*), sum(revenue) FROM wide
    WHERE cal_year IS NOT NULL
    UNION ALL
    SELECT 'product', count(*), sum(revenue) FROM wide
    WHERE product_name || category IS NOT NULL
    UNION ALL
    SELECT 'seller', count(*), sum(revenue) FROM wide
    WHERE seller_name || seller_region IS NOT NULL
    UNION ALL
    SELECT 'customer', count(*), sum(revenue) FROM wide
    WHERE customer_name || customer_segment IS NOT NULL
    UNION ALL
    SELECT 'region', count(*), sum(revenue) FROM wide
    WHERE customer_region IS NOT NULL
    UNION ALL
    SELECT 'category', count(*), sum(revenue) FROM wide
    WHERE category IS NOT NULL
    UNION ALL
    SELECT 'segment', count(*), sum(revenue) FROM wide
    WHERE customer_segment IS NOT NULL
)
SELECT breakdown, covered_rows,
       (SELECT count(*) FROM fact_sales) - covered_rows AS omitted_rows,
       coalesce(revenue, 0) AS covered_revenue,
       (SELECT coalesce(sum(f.revenue), 0) FROM fact_sales f) - covered_revenue AS omitted_revenue
FROM covered
