SELECT * FROM sale_feed
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, event_id DESC) = 1
