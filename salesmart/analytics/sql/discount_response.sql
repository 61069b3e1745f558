SELECT category, customer_segment, count(*) AS transactions,
       CASE WHEN min(discount) < max(discount)
            THEN regr_intercept(quantity, discount) END AS intercept,
       CASE WHEN min(discount) < max(discount) THEN regr_slope(quantity, discount) END AS slope,
       CASE WHEN min(discount) < max(discount) AND min(quantity) < max(quantity)
            THEN regr_r2(quantity, discount) END AS r_squared
FROM {sales_wide}
WHERE quantity > 0 AND discount BETWEEN 0 AND 0.20
  AND category IS NOT NULL AND customer_segment IS NOT NULL
GROUP BY category, customer_segment
