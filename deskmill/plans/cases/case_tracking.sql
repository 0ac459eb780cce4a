-- Status, age, last staff comment and pending code of each case.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), comments AS (
    SELECT case_id, logged_at, list_max(regexp_extract_all(body, '\[P\d{3}\]')) AS code,
        upper(trim(replace(author, chr(160), ' '), ' ')) IN (
            SELECT upper(trim(replace(cells[4], chr(160), ' '), ' ')) FROM sheet_rows WHERE sheet = 'dotacion'
                AND row_no > 1
        ) AS by_staff
    FROM case_log WHERE feed = 'comentario' AND logged_at IS NOT NULL
), latest AS (
    SELECT case_id, max(logged_at) AS last_at, max(logged_at) FILTER (by_staff) AS staff_comment_at,
        last(code ORDER BY logged_at, code) FILTER (by_staff AND code IS NOT NULL) AS pending_code
    FROM comments GROUP BY case_id
)
SELECT case_id,
    CASE WHEN status IN ('Cancelado', 'Canceled') THEN 'Cancelado' WHEN status = 'Rechazado' THEN 'Rechazado'
        WHEN status IN ('Cerrado', 'Resuelto', 'Finalizado') THEN 'Finalizado' ELSE 'En proceso' END AS general_status,
    coalesce(resolved_at, closed_at,
        if(status IN ('Cancelado', 'Cerrado', 'Resuelto'), modified_at, TIMESTAMP '2026-07-01 12:00:00'))
        AS effective_close,
    (coalesce(resolved_at::DATE, closed_at::DATE, DATE '2026-07-01') - opened_at::DATE)::INT AS days_open,
    staff_comment_at, (DATE '2026-07-01' - staff_comment_at::DATE)::INT AS idle_days,
    if(last_at IS NULL, NULL, coalesce(staff_comment_at = last_at, false)) AS staff_last, pending_code
FROM cases LEFT JOIN latest USING (case_id)
