SELECT * EXCLUDE (is_sound) FROM {conform_customers}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
