SELECT *, bool_or(changed) OVER (PARTITION BY year_month) AS rewritten FROM (
    SELECT sale_id, customer_id, revenue,
           nullif(c.customer_name, '') AS customer_name,
           nullif(c.customer_region, '') AS customer_region,
           nullif(c.customer_segment, '') AS customer_segment,
           year_month,
           w.customer_name IS DISTINCT FROM nullif(c.customer_name, '')
               OR w.customer_region IS DISTINCT FROM nullif(c.customer_region, '')
               OR w.customer_segment IS DISTINCT FROM nullif(c.customer_segment, '') AS changed
    FROM {sales_wide} w LEFT JOIN {customer_upsert} c USING (customer_id)
)
