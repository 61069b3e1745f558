SELECT n.event_id AS new_event_id, v.event_id AS void_event_id, sale_id, n.seller_id, n.revenue,
       (epoch_us(v.changed_at) - epoch_us(n.changed_at)) // 1000000 AS seconds_to_void
FROM {new_sales} n
JOIN (SELECT DISTINCT * FROM sale_feed WHERE event_kind = 'void') v USING (sale_id)
WHERE v.changed_at BETWEEN n.changed_at AND n.changed_at + INTERVAL 24 HOUR
