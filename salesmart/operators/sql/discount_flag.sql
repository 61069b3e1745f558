SELECT sale_id, discount, coalesce(discount > 0, false) AS had_discount FROM fact_sales
