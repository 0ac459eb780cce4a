-- Seats and occupancy beside offered and abandoned contacts, per half hour and queue.
WITH intervals AS (
    SELECT *, try(make_date(yr, mon, dy)) AS work_date, trim(login_id, ' ') AS seat_id,
        try_strptime(trim(slot, ' '), '%H:%M')::TIME AS slot_time
    FROM agent_intervals
    WHERE yr BETWEEN 1 AND 9999 AND work_date IS NOT NULL AND seat_id <> ''
        AND regexp_full_match(trim(slot, ' '), '([01]?\d|2[0-3]):[0-5]\d')
), firsts AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, work_date + slot_time) AS slot_at FROM intervals WHERE pcrc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slot_at, seat_id ORDER BY line_no) = 1
), supply AS (
    SELECT slot_at, upper(pcrc) AS queue, count(*) AS seats,
        sum(list_sum([0, t_talk, t_hold, t_acw])) / nullif(sum(t_login), 0) AS occupancy
    FROM firsts GROUP BY ALL
), demand AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, start_at) AS slot_at, upper(pcrc) AS queue, count(*) AS offered,
        count(*) FILTER (feed = 'ABANDONO') AS abandoned
    FROM traffic WHERE feed IN ('ATENDIDA', 'ABANDONO') AND start_at IS NOT NULL AND pcrc IS NOT NULL GROUP BY ALL
)
SELECT slot_at, queue, coalesce(seats, 0) AS seats, occupancy, coalesce(offered, 0) AS offered,
    coalesce(abandoned, 0) AS abandoned
FROM supply FULL JOIN demand USING (slot_at, queue)
