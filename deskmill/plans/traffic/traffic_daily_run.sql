-- The rows and hits of the five morning jobs per period. Resolution and surveys see only the loaded traffic.
WITH loaded AS (
    SELECT * FROM traffic WHERE line_no IN (SELECT line_no FROM {{contact_traffic}})
), counted AS (
    SELECT 'latest_periods_export' AS job, period::INT AS period, count(*) AS row_count, NULL AS hit_rows
    FROM {{latest_periods_export}} GROUP BY 2
    UNION ALL
    SELECT 'contact_traffic', period::INT, count(*), count(customer_id)
    FROM loaded JOIN {{caller_identity}} USING (line_no) GROUP BY 2
    UNION ALL
    SELECT 'first_contact_resolution', strftime(agent_start_at, '%Y%m')::INT, count(*), sum(flags[10])
    FROM (WITH traffic AS (FROM loaded) FROM {{first_contact_resolution}}) GROUP BY 2
    UNION ALL
    SELECT 'survey_quality', strftime(event_at, '%Y%m')::INT, count(*), count(contact_line_no)
    FROM (WITH traffic AS (FROM loaded) FROM {{survey_quality}})
    JOIN (SELECT survey_id, arg_max_null(event_at, line_no) AS event_at FROM survey_answers GROUP BY 1)
        USING (survey_id)
    GROUP BY 2
    UNION ALL
    SELECT 'retention_mart', period, sum(row_count), NULL FROM {{retention_mart}} GROUP BY 2
)
SELECT job, period, row_count::BIGINT AS row_count, hit_rows::BIGINT AS hit_rows,
    if(job = 'contact_traffic', EXISTS (
        FROM traffic WHERE feed = 'ATENDIDA' AND start_at >= '2026-06-30 17:00:00' AND start_at < '2026-07-01'), NULL)
        AS fresh
FROM counted
