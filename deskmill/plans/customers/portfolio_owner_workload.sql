-- Contacts and cases per month and the seat that owned their customer on their day.
WITH work AS (
    SELECT tax_id, start_at::DATE AS day, feed, true AS is_contact FROM traffic
    UNION ALL
    SELECT arg_max_null(tax_id, line_no), arg_max_null(opened_at, line_no)::DATE, NULL, false
    FROM case_extracts WHERE case_id IS NOT NULL GROUP BY case_id
), dated AS (
    SELECT *, nullif(upper(translate(tax_id, '.- ', '')), '') AS customer FROM work WHERE day IS NOT NULL
)
SELECT strftime(day, '%Y%m')::INT AS period, valid_from IS NOT NULL AS in_portfolio, owner_seat,
    count(DISTINCT customer) AS customers, count(*) FILTER (is_contact) AS contacts,
    count(*) FILTER (feed = 'ABANDONO') AS abandoned, count(*) FILTER (NOT is_contact) AS cases
FROM dated LEFT JOIN {{portfolio_history}}
    ON customer_id = customer AND day BETWEEN valid_from AND coalesce(valid_to, 'infinity'::DATE)
GROUP BY 1, 2, 3
