SELECT * EXCLUDE (is_sound) FROM {conform_dates}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY row_no) = 1
