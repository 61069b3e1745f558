SELECT seller_id, count(*) AS checked_sales,
       count(*) FILTER (discount < low) AS below_band,
       count(*) FILTER (discount > high) AS above_band,
       coalesce(sum(quantity::DECIMAL(20,0) * unit_price * (discount - high))
                FILTER (discount > high), 0) AS excess_amount
FROM (
    SELECT f.*,
           CASE customer_segment WHEN 'Corporativo' THEN 0.05 WHEN 'PYME' THEN 0.02
               ELSE 0.00 END AS low,
           CASE customer_segment WHEN 'Corporativo' THEN 0.20 WHEN 'PYME' THEN 0.10
               ELSE 0.05 END AS high
    FROM fact_sales f LEFT JOIN dim_customer USING (customer_id)
)
WHERE seller_id IS NOT NULL AND discount IS NOT NULL
GROUP BY seller_id
