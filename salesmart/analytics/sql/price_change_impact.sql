WITH recent AS (
    SELECT * FROM {dated_sales} QUALIFY cal_date > max(cal_date) OVER () - 365
),
changes AS (
    SELECT product_id, o.list_price AS old_price, n.list_price AS new_price
    FROM dim_product o JOIN {loaded_products} n USING (product_id)
    WHERE o.list_price <> n.list_price
),
weighed AS (
    SELECT product_id, old_price, new_price, coalesce(sum(quantity), 0)::BIGINT AS recent_units,
           coalesce(sum(quantity * (100 - 100 * coalesce(discount, 0))), 0)::HUGEINT
               * (100 * (new_price - old_price))::HUGEINT AS ten_thousandths
    FROM changes LEFT JOIN recent USING (product_id)
    GROUP BY product_id, old_price, new_price
)
SELECT product_id, old_price, new_price,
       (new_price - old_price) / nullif(old_price, 0) AS price_growth, recent_units,
       round_even(ten_thousandths / 100, 0)::BIGINT * 0.01 AS revenue_impact
FROM weighed
