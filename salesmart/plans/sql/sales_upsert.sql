SELECT *, NULL::BIGINT AS last_event_id FROM fact_sales ANTI JOIN sale_feed USING (sale_id)
UNION ALL
SELECT * EXCLUDE (event_id, changed_at, received_at, event_kind), event_id
FROM {last_sale_events}
WHERE event_kind <> 'void'
