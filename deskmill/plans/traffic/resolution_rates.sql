-- The shares of contacts resolved at three horizons, per month, queue and seat with subtotals.
WITH contacts AS (
    SELECT strftime(agent_start_at, '%Y%m')::INT AS month, upper(pcrc) AS queue, left(login_id, 8) AS seat_id,
        date_trunc('second', agent_start_at) AS began,
        date_diff('second', began, lead(began) OVER (
            PARTITION BY if(regexp_full_match(phone, '\+?56\d{9}|\d9\d{8}'), right(phone, 9), phone), media, queue
            ORDER BY agent_start_at, line_no)) AS gap
    FROM traffic
    WHERE feed = 'ATENDIDA' AND agent_start_at IS NOT NULL AND trim(phone, ' ') <> ''
        AND pcrc IS NOT NULL AND login_id IS NOT NULL
)
SELECT month AS period, queue, seat_id, count(*) AS contacts, avg(if(gap <= 1800, 0, 1)) AS rate_30m,
    avg(if(gap <= 86400, 0, 1)) AS rate_24h, avg(if(gap <= 604800, 0, 1)) AS rate_7d
FROM contacts
GROUP BY month, ROLLUP (queue, seat_id)
