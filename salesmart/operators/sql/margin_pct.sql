SELECT sale_id, revenue, profit,
       round_even((profit * 100)::BIGINT * 10000 / nullif((revenue * 100)::BIGINT, 0), 0)::BIGINT
           * 0.01 AS margin_pct
FROM fact_sales
