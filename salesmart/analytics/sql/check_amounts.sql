SELECT sale_id, 'revenue' AS rule_name, revenue AS booked,
       round_even((quantity::DECIMAL(20,0) * unit_price * (1 - discount) * 10000)::BIGINT / 100,
                  0)::BIGINT * 0.01 AS expected
FROM fact_sales
WHERE booked <> expected
UNION ALL
SELECT sale_id, 'profit', profit, revenue - cost FROM fact_sales WHERE profit <> revenue - cost
