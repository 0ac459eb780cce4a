-- Each open case's last staff comment, and the second working day after it.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), workdays AS (
    SELECT range::DATE AS d, row_number() OVER (ORDER BY range) AS n
    FROM range(DATE '2020-12-01', DATE '2035-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND strftime(range, '%m-%d') NOT IN ('01-01', '05-01', '05-21')
), comments AS (
    SELECT case_id, logged_at AS staff_comment_at, author AS staff_comment_by FROM case_log
    WHERE feed = 'comentario' AND logged_at IS NOT NULL AND upper(trim(replace(author, chr(160), ' '), ' ')) IN (
        SELECT upper(trim(replace(cells[4], chr(160), ' '), ' ')) FROM sheet_rows WHERE sheet = 'dotacion'
            AND row_no > 1)
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY logged_at DESC, author DESC) = 1
), due AS (
    SELECT c.*, if(year(staff_comment_at) BETWEEN 2021 AND 2033, later.d, NULL) AS follow_up_on
    FROM comments c ASOF LEFT JOIN workdays w ON staff_comment_at::DATE < w.d
    LEFT JOIN workdays later ON later.n = w.n + 1
)
SELECT case_id, status, staff_comment_at, staff_comment_by, follow_up_on,
    (DATE '2026-07-01' - follow_up_on)::INT AS breach_days
FROM cases LEFT JOIN due USING (case_id)
WHERE coalesce(status, '') NOT IN ('Cerrado', 'Resuelto', 'Finalizado', 'Cancelado', 'Canceled', 'Rechazado')
