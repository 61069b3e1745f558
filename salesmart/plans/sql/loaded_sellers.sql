SELECT * EXCLUDE (is_sound) FROM {conform_sellers}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_no) = 1
