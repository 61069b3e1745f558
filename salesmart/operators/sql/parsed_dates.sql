WITH typed AS (
    SELECT row_no,
        CASE WHEN regexp_full_match(date_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(date_id) AS BIGINT) END AS date_id,
        CASE WHEN regexp_full_match(cal_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND cal_date NOT LIKE '%0000-%'
            THEN try_cast(trim(cal_date) AS DATE) END AS cal_date,
        CASE WHEN regexp_full_match(cal_year, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(cal_year) AS INT) END AS cal_year,
        CASE WHEN regexp_full_match(cal_quarter, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(cal_quarter) AS INT) END AS cal_quarter,
        CASE WHEN regexp_full_match(cal_month, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(cal_month) AS INT) END AS cal_month,
        CASE WHEN length(month_name) BETWEEN 1 AND 20 THEN month_name END AS month_name,
        CASE WHEN regexp_full_match(iso_week, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(iso_week) AS INT) END AS iso_week,
        CASE WHEN length(day_name) BETWEEN 1 AND 20 THEN day_name END AS day_name,
        CASE WHEN regexp_full_match(is_weekend, ' *(?i:true|false|1|0) *')
            THEN try_cast(trim(is_weekend) AS BOOLEAN) END AS is_weekend
    FROM raw_calendar
)
SELECT t.*,
    (coalesce(r.date_id, '') <> '' AND t.date_id IS NULL)
        OR (coalesce(r.cal_date, '') <> '' AND t.cal_date IS NULL)
        OR (coalesce(r.cal_year, '') <> '' AND t.cal_year IS NULL)
        OR (coalesce(r.cal_quarter, '') <> '' AND t.cal_quarter IS NULL)
        OR (coalesce(r.cal_month, '') <> '' AND t.cal_month IS NULL)
        OR (coalesce(r.month_name, '') <> '' AND t.month_name IS NULL)
        OR (coalesce(r.iso_week, '') <> '' AND t.iso_week IS NULL)
        OR (coalesce(r.day_name, '') <> '' AND t.day_name IS NULL)
        OR (coalesce(r.is_weekend, '') <> '' AND t.is_weekend IS NULL) AS malformed,
    t.date_id IS NULL OR t.cal_date IS NULL AS incomplete
FROM typed t JOIN raw_calendar r USING (row_no)
