SELECT customer_id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns
FROM (
    SELECT customer_id,
           CASE WHEN d.customer_id IS NULL THEN 'added'
                WHEN s.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           concat_ws(',',
               if(nullif(d.customer_name, '') IS DISTINCT FROM s.customer_name,
                  'customer_name', NULL),
               if(nullif(d.email, '') IS DISTINCT FROM s.email, 'email', NULL),
               if(nullif(d.phone, '') IS DISTINCT FROM s.phone, 'phone', NULL),
               if(nullif(d.city, '') IS DISTINCT FROM s.city, 'city', NULL),
               if(nullif(d.customer_region, '') IS DISTINCT FROM s.customer_region,
                  'customer_region', NULL),
               if(nullif(d.customer_segment, '') IS DISTINCT FROM s.customer_segment,
                  'customer_segment', NULL),
               if(d.registered_on IS DISTINCT FROM s.registered_on, 'registered_on', NULL)
           ) AS differing
    FROM dim_customer d FULL JOIN {loaded_customers} s USING (customer_id)
)
WHERE change_kind <> 'changed' OR differing <> ''
