-- Logged and productive hours of the first delivery of each seat and half hour.
WITH seats AS (
    SELECT * REPLACE (trim(seat_id, ' ') AS seat_id) FROM seat_days
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, trim(seat_id, ' ') ORDER BY line_no DESC) = 1
), intervals AS (
    SELECT *, try(make_date(yr, mon, dy)) AS work_date, trim(login_id, ' ') AS seat_id,
        try_strptime(trim(slot, ' '), '%H:%M')::TIME AS slot_time
    FROM agent_intervals
    WHERE yr BETWEEN 1 AND 9999 AND work_date IS NOT NULL AND seat_id <> ''
        AND regexp_full_match(trim(slot, ' '), '([01]?\d|2[0-3]):[0-5]\d')
)
SELECT work_date, left(slot_time::VARCHAR, 5) AS slot, i.seat_id,
    if(upper(platform) = 'USUARIOS' OR hour(slot_time) BETWEEN 9 AND 17, 'DH', 'FH') AS band, employee_id,
    coalesce(t_login, 0) / 3600 AS login_hours,
    list_sum([0, t_talk, t_hold, t_acw, t_waiting, t_outbound, t_consult, t_training, t_admin, t_feedback]) / 3600
        AS productive_hours
FROM intervals i LEFT JOIN seats s ON s.snapshot_date = work_date AND s.seat_id = i.seat_id
QUALIFY row_number() OVER (PARTITION BY work_date, slot_time, i.seat_id ORDER BY i.line_no) = 1
