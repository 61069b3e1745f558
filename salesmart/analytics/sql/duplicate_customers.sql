WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM dim_customer
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM dim_customer
), usable AS (
    SELECT * FROM contacts WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
), links AS (
    SELECT a.customer_id AS origin, b.customer_id AS other
    FROM usable a JOIN usable b USING (kind, contact)
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION
    SELECT r.customer_id, l.other FROM reach r JOIN links l ON l.origin = r.other
)
SELECT customer_id, master_id, count(*) OVER (PARTITION BY master_id) AS group_size,
       coalesce(sum(revenue) OVER (PARTITION BY master_id), 0) AS group_revenue
FROM (SELECT customer_id, min(other) AS master_id FROM reach GROUP BY ALL) m
LEFT JOIN (SELECT customer_id, sum(revenue) AS revenue FROM fact_sales GROUP BY ALL) s
    USING (customer_id)
