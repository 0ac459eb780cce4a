-- Lines, contacts, cases and the latest recommendation score of each current customer.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), customers AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id, arg_max_null(segment, line_no) AS segment
    FROM portfolio_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM portfolio_snapshots) GROUP BY 1
), accounts AS (
    SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, count(DISTINCT account) AS lines
    FROM installed_base WHERE loaded_on = (SELECT max(loaded_on) FROM installed_base) GROUP BY 1
), calls AS (
    SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, count(*) AS contacts,
        count(*) FILTER (feed = 'ABANDONO') AS abandoned, max(start_at) AS last_contact_at
    FROM traffic GROUP BY 1
), matters AS (
    SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, count(*) AS all_cases,
        count(*) FILTER (resolved_at IS NULL AND closed_at IS NULL) AS open_cases
    FROM cases GROUP BY 1
), opinions AS (
    SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, last(nps ORDER BY answered_at, line_no) AS last_nps
    FROM survey_answers WHERE answered_at IS NOT NULL AND nps BETWEEN 0 AND 10 GROUP BY 1
)
SELECT customer_id, segment, coalesce(lines, 0) AS lines, coalesce(contacts, 0) AS contacts,
    coalesce(abandoned, 0) AS abandoned, last_contact_at, coalesce(all_cases, 0) AS cases,
    coalesce(open_cases, 0) AS open_cases, last_nps
FROM customers
LEFT JOIN accounts USING (customer_id) LEFT JOIN calls USING (customer_id)
LEFT JOIN matters USING (customer_id) LEFT JOIN opinions USING (customer_id)
WHERE customer_id IS NOT NULL
