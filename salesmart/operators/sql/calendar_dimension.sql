SELECT strftime(cal_date, '%Y%m%d')::BIGINT AS date_id, cal_date,
       year(cal_date) AS cal_year, quarter(cal_date) AS cal_quarter, month(cal_date) AS cal_month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(cal_date)] AS month_name,
       week(cal_date) AS iso_week,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado',
        'Domingo'][isodow(cal_date)] AS day_name,
       isodow(cal_date) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(make_date(year(max(cal_date)) + 1, 1, 1),
                                  make_date(year(max(cal_date)) + 2, 12, 31),
                                  INTERVAL 1 DAY))::DATE AS cal_date
    FROM dim_date
)
