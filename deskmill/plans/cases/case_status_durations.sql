-- Each case's runs of one status, by plain windows over the whole case.
WITH changes AS (
    SELECT case_id, logged_at, max(trim(new_value, ' ')) AS status FROM case_log
    WHERE feed = 'historial' AND case_id IS NOT NULL AND logged_at <= TIMESTAMP '2026-07-01 12:00:00'
        AND trim(field_name, ' ') = 'Estado' AND trim(new_value, ' ') <> ''
    GROUP BY ALL
), entries AS (
    FROM changes QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY case_id ORDER BY logged_at)
), stays AS (
    SELECT case_id, row_number() OVER in_order AS stay_no, status, logged_at AS entered_at,
        lead(logged_at) OVER in_order AS left_at
    FROM entries WINDOW in_order AS (PARTITION BY case_id ORDER BY logged_at)
)
SELECT *, date_diff('microsecond', entered_at, coalesce(left_at,
    if(status IN ('Cerrado', 'Resuelto', 'Finalizado', 'Cancelado', 'Canceled', 'Rechazado'), NULL,
        TIMESTAMP '2026-07-01 12:00:00'))) // 1000000 AS stay_seconds
FROM stays
