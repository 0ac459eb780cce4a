-- Every day of the years in which cases were opened.
WITH days AS (
    SELECT unnest(generate_series(
        make_date(min(year(opened_at)), 1, 1), make_date(max(year(opened_at)), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM case_extracts WHERE year(opened_at) BETWEEN 2020 AND 2035
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, quarter(d)::INT AS quarter,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre',
        'Diciembre'][month(d)] AS month_name,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)] AS day_name,
    isodow(d)::INT AS weekday, week(d)::INT AS iso_week, isodow(d) > 5 AS weekend,
    NOT weekend AND strftime(d, '%m-%d') NOT IN ('01-01', '05-01', '05-21') AS working,
    (sum(working::INT) OVER (ORDER BY d))::INT AS working_index
FROM days
