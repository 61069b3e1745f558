WITH sales AS (
    SELECT true AS is_stored, * FROM fact_sales
    UNION ALL
    SELECT false, * EXCLUDE (row_no, is_sound) FROM {conform_sales}
    WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY row_no) = 1
    UNION ALL BY NAME
    SELECT NULL AS is_stored
), counts AS (
    SELECT column_name, value,
           count(*) FILTER (is_stored) AS old_rows, count(*) FILTER (NOT is_stored) AS new_rows
    FROM (SELECT is_stored, COLUMNS(* EXCLUDE (is_stored, sale_id))::DECIMAL(38, 2) FROM sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_stored))))
    GROUP BY column_name, value
), gaps AS (
    SELECT column_name, value,
           abs(if(column_name LIKE '%id', old_rows, sum(old_rows) OVER so_far)
                   / nullif(sum(old_rows) OVER whole, 0)
               - if(column_name LIKE '%id', new_rows, sum(new_rows) OVER so_far)
                   / nullif(sum(new_rows) OVER whole, 0)) AS gap
    FROM counts
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       coalesce(sum(old_rows) FILTER (value IS NOT NULL), 0) AS stored_values,
       coalesce(sum(new_rows) FILTER (value IS NOT NULL), 0) AS delivered_values,
       coalesce(sum(old_rows) FILTER (value IS NULL), 0) AS stored_nulls,
       coalesce(sum(new_rows) FILTER (value IS NULL), 0) AS delivered_nulls,
       if(column_name LIKE '%id', sum(gap) / 2, max(gap)) AS distance
FROM counts LEFT JOIN gaps USING (column_name, value)
GROUP BY column_name
