-- The intervals that no earlier report delivered within a month, with the employee on the seat.
WITH seats AS (
    SELECT * REPLACE (trim(seat_id, ' ') AS seat_id) FROM seat_days
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, trim(seat_id, ' ') ORDER BY line_no DESC) = 1
), keyed AS (
    SELECT line_no, loaded_on, yr::BIGINT * 10000 + mon::BIGINT * 100 + dy AS date_key,
        if(length(trim(slot, ' ')) = 4, '0', '') || trim(slot, ' ') AS slot, login_id, t_login
    FROM agent_intervals
)
SELECT k.*, employee_id
FROM keyed k
LEFT JOIN seats ON strftime(snapshot_date, '%Y%m%d')::BIGINT = date_key AND seat_id = trim(login_id, ' ')
WHERE NOT EXISTS (
    FROM keyed earlier
    WHERE earlier.loaded_on < k.loaded_on AND earlier.date_key = k.date_key
        AND earlier.slot IS NOT DISTINCT FROM k.slot AND earlier.login_id IS NOT DISTINCT FROM k.login_id
        AND k.date_key >= strftime(k.loaded_on - INTERVAL 1 MONTH, '%Y%m%d')::BIGINT
)
