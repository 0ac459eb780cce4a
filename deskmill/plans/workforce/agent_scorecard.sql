-- Contacts, answers, talk time and net satisfaction per employee and month.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), work AS (
    SELECT left(login_id, 8) AS seat, agent_start_at::DATE AS day, true AS is_contact, t_talk, NULL AS r_agent
    FROM traffic WHERE feed = 'ATENDIDA'
    UNION ALL
    SELECT regexp_replace(trim(agent_id, ' '), '\.0$', ''), event_at::DATE, false, NULL, r_agent FROM answers
), occupants AS (
    SELECT trim(seat_id, ' ') AS seat, snapshot_date, arg_max(lpad(employee_id, 8, '0'), line_no) AS employee_id
    FROM seat_days WHERE regexp_full_match(employee_id, '\d{1,8}') GROUP BY 1, 2
)
SELECT employee_id, strftime(day, '%Y%m')::INT AS period, count(*) FILTER (is_contact) AS contacts,
    count(*) FILTER (NOT is_contact) AS answers, avg(t_talk) FILTER (t_talk >= 0) AS mean_talk,
    avg(sign(r_agent::BIGINT - 3)) FILTER (r_agent BETWEEN 1 AND 5) AS net_satisfaction
FROM work w ASOF JOIN occupants o ON o.seat = w.seat AND day >= snapshot_date
GROUP BY ALL
