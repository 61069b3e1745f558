SELECT * EXCLUDE (is_sound) FROM {conform_products}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
