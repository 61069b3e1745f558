WITH fields(source_table, column_name, row_no, delivered, parsed) AS (
    SELECT 'raw_customers', name, row_no, r.value, t.value
    FROM (FROM raw_customers
          UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (row_no, notes)))) r
    LEFT JOIN (UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {parsed_customers})
               ON * EXCLUDE (row_no)) t USING (row_no, name)
    UNION ALL
    SELECT 'raw_products', name, row_no, r.value, t.value
    FROM (FROM raw_products UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (row_no)))) r
    LEFT JOIN (UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {parsed_products})
               ON * EXCLUDE (row_no)) t USING (row_no, name)
    UNION ALL
    SELECT 'raw_sellers', name, row_no, r.value, t.value
    FROM (FROM raw_sellers UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (row_no)))) r
    LEFT JOIN (UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {parsed_sellers})
               ON * EXCLUDE (row_no)) t USING (row_no, name)
    UNION ALL
    SELECT 'raw_calendar', name, row_no, r.value, t.value
    FROM (FROM raw_calendar UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (row_no)))) r
    LEFT JOIN (UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {parsed_dates})
               ON * EXCLUDE (row_no)) t USING (row_no, name)
    UNION ALL
    SELECT 'raw_sales', name, row_no, r.value, t.value
    FROM (FROM raw_sales UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (row_no, notes)))) r
    LEFT JOIN (UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {parsed_sales})
               ON * EXCLUDE (row_no)) t USING (row_no, name)
), layout AS (
    SELECT table_name AS source_table, column_name
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND column_name NOT IN ('row_no', 'notes')
)
SELECT source_table, column_name,
       count(*) FILTER (delivered <> '') AS filled_rows,
       count(*) FILTER (delivered <> '' AND parsed IS NULL) AS malformed_rows,
       min(row_no) FILTER (delivered <> '' AND parsed IS NULL) AS first_row_no,
       malformed_rows = 0 AS passed
FROM layout LEFT JOIN fields USING (source_table, column_name)
GROUP BY source_table, column_name
