-- Net scores per month, channel and the agent's tenure band.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), staff AS (
    SELECT line_no, cells[1] AS month, cells[3] AS seat, upper(cells[5]) <> upper(cells[6]) AS moved,
        if(regexp_full_match(cells[7], '\d{4}-\d\d-\d\d'), try_cast(cells[7] AS DATE), NULL) AS joined_on
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 AND regexp_full_match(cells[1], '\d{6}')
), served AS (
    SELECT answers.*, moved, event_at::DATE - joined_on AS tenure
    FROM answers LEFT JOIN staff ON seat = regexp_replace(trim(agent_id, ' '), '\.0$', '')
    QUALIFY row_number() OVER (
        PARTITION BY survey_id ORDER BY month = strftime(event_at, '%Y%m') DESC, month DESC, staff.line_no DESC) = 1
)
SELECT strftime(event_at, '%Y%m')::INT AS period, channel,
    CASE WHEN tenure < 30 THEN if(moved, 'TRASLADO', 'OJT') WHEN tenure < 90 THEN 'NUEVO'
        WHEN tenure < 180 THEN 'REGULAR' WHEN tenure >= 180 THEN 'ANTIGUO' END AS tenure_band,
    count(*) AS answers,
    avg((r_global > 3)::INT - (r_global < 3)::INT) FILTER (r_global BETWEEN 1 AND 5) AS net_satisfaction,
    avg((r_agent > 3)::INT - (r_agent < 3)::INT) FILTER (r_agent BETWEEN 1 AND 5) AS net_agent_satisfaction,
    avg((nps > 8)::INT - (nps < 7)::INT) FILTER (nps BETWEEN 0 AND 10) AS net_promoter,
    avg((r_solved = 1)::INT) FILTER (r_solved IN (1, 2)) AS solved_share
FROM served GROUP BY 1, 2, 3
