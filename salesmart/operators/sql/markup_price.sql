SELECT product_id,
       round_even((unit_cost * 100)::BIGINT * 120 / 100, 0)::BIGINT * 0.01 AS floor_price,
       round_even((unit_cost * 100)::BIGINT * 160 / 100, 0)::BIGINT * 0.01 AS ceiling_price,
       CASE WHEN unit_cost IS NULL OR list_price IS NULL THEN 'unknown'
            WHEN list_price < floor_price THEN 'below'
            WHEN list_price > ceiling_price THEN 'above'
            ELSE 'within' END AS verdict
FROM dim_product
