-- The agent behind each answer, from that month's staff list or the latest, and their tenure.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), staff AS (
    SELECT line_no, cells[1] AS month, cells[2] AS employee_id, cells[3] AS seat,
        upper(cells[5]) <> upper(cells[6]) AS moved,
        if(regexp_full_match(cells[7], '\d{4}-\d\d-\d\d'), try_cast(cells[7] AS DATE), NULL) AS joined_on
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 AND regexp_full_match(cells[1], '\d{6}')
)
SELECT survey_id,
    CASE WHEN month = strftime(event_at, '%Y%m') THEN 'EXACT' WHEN month IS NOT NULL THEN 'LATEST' END AS matched,
    employee_id, (event_at::DATE - joined_on)::INT AS tenure_days,
    CASE WHEN tenure_days < 30 THEN if(moved, 'TRASLADO', 'OJT') WHEN tenure_days < 90 THEN 'NUEVO'
        WHEN tenure_days < 180 THEN 'REGULAR' WHEN tenure_days >= 180 THEN 'ANTIGUO' END AS tenure_band
FROM answers LEFT JOIN staff ON seat = regexp_replace(trim(agent_id, ' '), '\.0$', '')
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY matched, month DESC, staff.line_no DESC) = 1
