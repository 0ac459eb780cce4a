-- Per month and first signing agent: the retention cases, and the accounts that their customers had and lost.
WITH history AS (
    SELECT DISTINCT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id, period::INT AS period, account
    FROM {{installed_base_history}}
), customers AS (
    SELECT case_id, upper(translate(arg_max_null(tax_id, line_no), '.- ', '')) AS customer_id
    FROM case_extracts GROUP BY case_id
), agents AS (
    SELECT case_id, first(user_name ORDER BY noted_at NULLS LAST, note_no) AS user_name
    FROM {{retention_notes}} WHERE user_name IS NOT NULL GROUP BY case_id
), requests AS (
    SELECT case_id, period, user_name, customer_id, period + if(period % 100 = 12, 89, 1) AS next_period
    FROM {{retention_handling_days}} JOIN customers USING (case_id) LEFT JOIN agents USING (case_id)
), judged AS (
    SELECT r.period, user_name, count(had.account) AS accounts, count(had.account) - count(has.account) AS lost
    FROM requests r
    LEFT JOIN (SELECT DISTINCT period AS delivered FROM history) ON delivered = next_period
    LEFT JOIN history had ON had.customer_id = r.customer_id AND had.period = if(delivered IS NULL, NULL, r.period)
    LEFT JOIN history has ON has.customer_id = r.customer_id AND has.period = next_period AND has.account = had.account
    GROUP BY case_id, r.period, user_name
)
SELECT period, user_name, count(*) AS cases, count(*) FILTER (accounts > 0) AS measured_cases,
    count(*) FILTER (accounts > 0 AND lost = 0) AS retained_cases, sum(accounts)::BIGINT AS accounts_at_risk,
    sum(lost)::BIGINT AS accounts_lost, retained_cases / nullif(measured_cases, 0) AS effectiveness
FROM judged GROUP BY period, user_name
