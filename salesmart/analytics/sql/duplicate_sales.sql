SELECT sale_id, min(sale_id) OVER alike AS original_sale_id, count(*) OVER alike AS group_size,
       revenue
FROM fact_sales
WINDOW alike AS (PARTITION BY date_id, customer_id, product_id, seller_id, quantity, unit_price,
                              discount, cost, revenue, profit)
QUALIFY sale_id > original_sale_id
