-- The customers with a score of at most 8 in the latest web campaign.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), campaign AS (
    SELECT * FROM answers WHERE channel = 'WEB' AND regexp_full_match(period, '\d{4}(0[1-9]|1[0-2])')
    QUALIFY period = max(period) OVER ()
)
SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, period::INT AS period, count(*) AS low_answers,
    min(nps) AS lowest_nps
FROM campaign WHERE regexp_matches(tax_id, '[0-9]') AND nps BETWEEN 0 AND 8 GROUP BY 1, 2
