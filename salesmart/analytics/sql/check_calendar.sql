WITH given AS (SELECT * FROM {loaded_dates}),
days AS (
    SELECT unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS d
    FROM given
),
compared AS (
    SELECT date_id, cal_date,
           unnest(['date_id', 'cal_year', 'cal_quarter', 'cal_month', 'month_name', 'iso_week',
                   'day_name', 'is_weekend']) AS finding,
           unnest([date_id::TEXT, cal_year::TEXT, cal_quarter::TEXT, cal_month::TEXT, month_name,
                   iso_week::TEXT, day_name, is_weekend::TEXT]) AS delivered,
           unnest([strftime(cal_date, '%Y%m%d')::BIGINT::TEXT, year(cal_date)::TEXT,
                   quarter(cal_date)::TEXT, month(cal_date)::TEXT,
                   ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
                    'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(cal_date)],
                   weekofyear(cal_date)::TEXT,
                   ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado',
                    'Domingo'][isodow(cal_date)],
                   (isodow(cal_date) > 5)::TEXT]) AS expected
    FROM given
),
findings AS (
    SELECT * FROM compared WHERE delivered <> expected
    UNION ALL
    SELECT strftime(d, '%Y%m%d')::BIGINT, cal_date + 1, 'missing_days', NULL, NULL
    FROM days ASOF JOIN (SELECT DISTINCT cal_date FROM given) ON d >= cal_date
    WHERE d <> cal_date
),
sales AS (SELECT date_id, count(*) AS n FROM {parsed_sales} GROUP BY date_id)
SELECT cal_date, finding, delivered, expected, count(*) AS days,
       coalesce(sum(n), 0)::BIGINT AS sales_affected
FROM findings LEFT JOIN sales USING (date_id)
GROUP BY ALL
