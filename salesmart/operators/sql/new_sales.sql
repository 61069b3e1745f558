SELECT DISTINCT * FROM sale_feed WHERE event_kind = 'new'
