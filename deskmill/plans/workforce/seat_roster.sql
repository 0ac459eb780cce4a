-- Every seat row, cleaned, with the latest employment dates of its employee.
WITH staff AS (
    SELECT trim(cells[2], ' ')::BIGINT AS employee_no, cells[2] AS employee_id,
        if(regexp_full_match(cells[7], '\d{4}-\d\d-\d\d'), try_cast(cells[7] AS DATE), NULL) AS joined_on,
        if(regexp_full_match(cells[8], '\d{4}-\d\d-\d\d'), try_cast(cells[8] AS DATE), NULL) AS left_on
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 AND regexp_full_match(cells[2], ' *\d{1,18} *')
    QUALIFY row_number() OVER (PARTITION BY employee_no ORDER BY cells[1] DESC NULLS LAST, line_no DESC) = 1
)
SELECT line_no, snapshot_date, trim(seat_id, ' ') AS seat_id, trim(seat_label, ' ') AS seat_label,
    trim(platform, ' ') AS platform, trim(agent_name, ' ') AS agent_name,
    nullif(trim(agent_tax_id, ' '), '') AS agent_tax_id,
    staff.employee_id, joined_on, coalesce(left_on, snapshot_date) AS employed_to
FROM seat_days s
LEFT JOIN staff ON employee_no = if(regexp_full_match(s.employee_id, ' *\d{1,18} *'), s.employee_id::BIGINT, NULL)
WHERE s.seat_id IS NOT NULL
