-- Each case's target, from the best rule of each of three levels.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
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
)
SELECT * FROM targets
