-- The time and author of each case's last change into each terminal state.
WITH latest AS (
    SELECT case_id, logged_at, author, replace(upper(rtrim(new_value, ' ')), 'CANCELED', 'CANCELADO') AS state
    FROM case_log
    WHERE feed = 'historial' AND case_id IS NOT NULL AND logged_at IS NOT NULL
        AND upper(rtrim(field_name, ' ')) = 'ESTADO'
        AND state IN ('RESUELTO', 'FINALIZADO', 'CERRADO', 'CANCELADO', 'RECHAZADO')
    QUALIFY row_number() OVER (PARTITION BY case_id, state ORDER BY logged_at DESC, author DESC NULLS LAST) = 1
)
SELECT case_id,
    max(logged_at) FILTER (state = 'RESUELTO') AS resolved_at, max(author) FILTER (state = 'RESUELTO') AS resolved_by,
    max(logged_at) FILTER (state = 'FINALIZADO') AS finished_at,
    max(author) FILTER (state = 'FINALIZADO') AS finished_by,
    max(logged_at) FILTER (state = 'CERRADO') AS closed_at, max(author) FILTER (state = 'CERRADO') AS closed_by,
    max(logged_at) FILTER (state = 'CANCELADO') AS cancelled_at,
    max(author) FILTER (state = 'CANCELADO') AS cancelled_by,
    max(logged_at) FILTER (state = 'RECHAZADO') AS rejected_at, max(author) FILTER (state = 'RECHAZADO') AS rejected_by
FROM latest GROUP BY case_id
