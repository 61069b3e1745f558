SELECT date_trunc('hour', changed_at) AS hour_start, seller_region,
       count(*) AS transactions,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM {new_sales} s JOIN dim_seller USING (seller_id)
WHERE seller_region <> ''
GROUP BY hour_start, seller_region
