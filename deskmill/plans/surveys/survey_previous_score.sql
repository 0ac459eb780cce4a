-- Each voice or chat answer with its customer's latest web score in the window before it.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), identified AS (
    SELECT *, if(regexp_matches(tax_id, '[0-9]'), upper(translate(tax_id, '.- ', '')), NULL) AS customer_id FROM answers
)
SELECT a.survey_id, w.survey_id AS web_survey_id, w.answered_at AS web_answered_at, w.nps AS web_nps
FROM identified a
LEFT JOIN identified w ON w.customer_id = a.customer_id AND w.channel = 'WEB' AND w.nps BETWEEN 0 AND 10
    AND w.answered_at::DATE BETWEEN date_trunc('month', a.answered_at) - INTERVAL 3 MONTH AND a.answered_at::DATE
WHERE a.channel <> 'WEB'
QUALIFY row_number() OVER (PARTITION BY a.survey_id ORDER BY w.answered_at DESC, w.survey_id DESC) = 1
