-- Each case's target, deadline, working minutes and verdict.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), workdays AS (
    SELECT range::DATE AS d, row_number() OVER (ORDER BY range) AS n
    FROM range(DATE '2020-12-01', DATE '2035-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND strftime(range, '%m-%d') NOT IN ('01-01', '05-01', '05-21')
), rules AS (
    SELECT line_no, sla_mode, coalesce(rule_state = 'Vigente', false) AS is_current,
        CASE WHEN sla_mode = 'Calendario' THEN sla * 24 WHEN sla_unit = 'Horas' THEN sla ELSE sla * 9 END AS hours,
        upper(rtrim(coalesce(COLUMNS(['business_line', 'reason', 'topic', 'subtopic']), ''), ' '))
    FROM sla_rules
), offers AS (
    SELECT case_id, level, r.line_no, r.sla_mode, hours
    FROM (SELECT case_id, upper(rtrim(COLUMNS(['business_line', 'reason', 'topic', 'subtopic']), ' ')) FROM cases) c
    JOIN rules r ON r.reason = c.reason, unnest([1, 2, 3]) AS levels(level)
    WHERE CASE level
        WHEN 1 THEN r.business_line <> '' AND r.business_line = c.business_line
            AND r.topic = c.topic AND r.subtopic = c.subtopic
        WHEN 2 THEN r.business_line = '' AND r.topic = c.topic AND r.subtopic = c.subtopic
        ELSE r.topic = '' AND r.subtopic = '' END
    QUALIFY row_number() OVER (PARTITION BY case_id, level ORDER BY is_current DESC, r.line_no) = 1
), targets AS (
    SELECT case_id, min(level) AS rule_level, arg_min(o.line_no, level) AS rule_line_no,
        coalesce(arg_min(o.sla_mode, level), 'Calendario') AS sla_mode,
        coalesce(list(hours ORDER BY level) FILTER (o.sla_mode IN ('Calendario', 'Laboral')), [24])[1]::DECIMAL(10, 2)
            AS sla_hours
    FROM cases LEFT JOIN offers o USING (case_id) GROUP BY case_id
), measured AS (
    SELECT case_id, opened_at,
        coalesce(status IN ('Cerrado', 'Resuelto', 'Finalizado', 'Cancelado', 'Canceled', 'Rechazado'), false) AS ended,
        coalesce(resolved_at, closed_at,
            if(status IN ('Cancelado', 'Cerrado', 'Resuelto'), modified_at, TIMESTAMP '2026-07-01 12:00:00'))
                AS ended_at
    FROM cases WHERE year(opened_at) BETWEEN 2021 AND 2033 AND year(ended_at) BETWEEN 2021 AND 2033
), started AS (
    SELECT c.*, if(d = opened_at::DATE AND opened_at::TIME >= '08:30', opened_at, d + TIME '09:00') AS start_at,
        n AS start_n
    FROM measured c ASOF JOIN workdays ON (opened_at + INTERVAL 6 HOUR)::DATE <= d
), pulled_back AS (
    SELECT *,
        CASE WHEN ended_at::TIME >= '18:00' THEN ended_at::DATE + TIME '18:00'
            WHEN ended_at::TIME < '08:30' THEN ended_at::DATE - if(isodow(ended_at) = 1, 3, 1) + TIME '18:00'
            ELSE ended_at END AS pulled
    FROM started
), snapped AS (
    SELECT c.*, if(d = pulled::DATE, pulled, d + TIME '18:00') AS end_at
    FROM pulled_back c ASOF JOIN workdays ON pulled::DATE <= d
), spanned AS (
    SELECT *, date_diff('minute', date_trunc('minute', start_at), date_trunc('minute', end_at)) AS elapsed,
        if(elapsed < 0, 0, elapsed // 1440 + 1)::INT AS days
    FROM snapped
), worked AS (
    SELECT c.*, if(days = 0, 0, n - start_n + 1) AS working,
        greatest(elapsed - 870 * working - 1440 * (days - working) + if(start_at::TIME > end_at::TIME, 0, 870), 0)
            AS minutes
    FROM spanned c ASOF JOIN workdays ON start_at::DATE + days - 1 >= d
), asked AS (
    SELECT *, if(sla_hours BETWEEN 0 AND 2000, sla_hours, NULL) AS hours FROM worked JOIN targets USING (case_id)
), budgets AS (
    SELECT *, floor(hours * 60)::INT AS budget, 1080 - hour(start_at) * 60 - minute(start_at) AS left_today,
        (budget > left_today)::INT AS spill, budget - spill * left_today AS remaining,
        start_at + to_hours(floor(hours)::INT) AS by_clock
    FROM asked
), deadlines AS (
    SELECT b.*,
        if(spill = 0 AND goal.d - start_at::DATE = remaining // 540, goal.d + start_at::TIME, goal.d + TIME '09:00')
            + to_minutes(remaining % 540) AS working_due,
        if(w.d = by_clock::DATE AND by_clock::TIME >= '08:30', by_clock, w.d + TIME '09:00') AS calendar_due
    FROM budgets b
    LEFT JOIN workdays goal ON goal.n = start_n + spill + remaining // 540
    ASOF LEFT JOIN workdays w ON (by_clock + INTERVAL 6 HOUR)::DATE <= w.d
)
SELECT case_id, ended_at, sla_hours, sla_mode, if(sla_mode = 'Laboral', working_due, calendar_due) AS due_at,
    minutes AS handling_minutes,
    CASE WHEN ended_at > due_at THEN 'NO CUMPLE' WHEN due_at IS NULL OR ended THEN 'CUMPLE' ELSE 'DENTRO DE PLAZO' END
        AS compliance,
    CASE WHEN day(due_at) <= 7 THEN 1 WHEN day(due_at) <= 14 THEN 2 WHEN day(due_at) <= 21 THEN 3
        ELSE 4 END AS due_week,
    least(greatest(1 + (ended_at::DATE - opened_at::DATE), 1), 9)::INT AS age_band
FROM deadlines
