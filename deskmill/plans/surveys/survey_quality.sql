-- Each answer's scores, its contact's outcome and its weight.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), contacts AS (
    SELECT upper(conn_id) AS connection, min(line_no) AS contact_line_no,
        arg_min_null(business_result, line_no) AS result
    FROM traffic WHERE feed = 'ATENDIDA' AND trim(conn_id, ' ') <> '' GROUP BY 1
), classes AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id, strftime(snapshot_date, '%Y%m') AS month,
        upper(arg_max_null(premium, line_no)) AS premium
    FROM portfolio_snapshots GROUP BY 1, 2
)
SELECT survey_id,
    CASE WHEN r_global IN (1, 2) THEN -1 WHEN r_global = 3 THEN 0 WHEN r_global IN (4, 5) THEN 1 END AS global_score,
    CASE WHEN r_agent IN (1, 2) THEN -1 WHEN r_agent = 3 THEN 0 WHEN r_agent IN (4, 5) THEN 1 END AS agent_score,
    CASE WHEN nps BETWEEN 0 AND 6 THEN -1 WHEN nps IN (7, 8) THEN 0 WHEN nps IN (9, 10) THEN 1 END AS nps_score,
    CASE r_solved WHEN 1 THEN 1 WHEN 2 THEN 0 END AS solved, contact_line_no,
    CASE WHEN result IS NULL THEN 'No encontrados' WHEN trim(result, ' ') = '' THEN 'NO TIPIFICADOS' ELSE result END
        AS outcome,
    (global_score * CASE premium WHEN 'SI' THEN 0.6 WHEN 'NO' THEN 0.4 END)::DECIMAL(2, 1) AS weighted_score
FROM answers
LEFT JOIN contacts ON connection = upper(conn_id)
LEFT JOIN classes ON customer_id = upper(translate(tax_id, '.- ', '')) AND month = strftime(event_at, '%Y%m')
