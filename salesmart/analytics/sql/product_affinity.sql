WITH items AS (
    SELECT DISTINCT [customer_id, seller_id, date_id] AS basket, product_id
    FROM fact_sales
    WHERE list_count(basket) = 3 AND product_id IS NOT NULL AND quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) >= 3
