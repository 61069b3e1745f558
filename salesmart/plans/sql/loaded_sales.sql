SELECT * FROM (
    SELECT * EXCLUDE (is_sound) FROM {conform_sales}
    WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY row_no) = 1
)
WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM {loaded_customers}))
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM {loaded_products}))
  AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM {loaded_sellers}))
  AND (date_id IS NULL OR date_id IN (SELECT date_id FROM {loaded_dates}))
