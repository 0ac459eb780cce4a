-- The valid rows of each case's last extract, cleaned, with the segment of the customer's name.
WITH segments AS (
    SELECT upper(rtrim(customer_name, ' ')) AS name, nullif(arg_min_null(segment, line_no), '') AS segment
    FROM portfolio_snapshots GROUP BY 1
)
SELECT line_no, case_id, extracted_at, opened_at, nullif(parent_case_id, 0) AS parent_case_id,
    nullif(status, '') AS status, nullif(origin, '') AS origin, nullif(subject, '') AS subject,
    nullif(replace(quantity, '.0', ''), '') AS quantity, nullif(replace(contact_phone, '.0', ''), '') AS contact_phone,
    nullif(replace(contact_mobile, '.0', ''), '') AS contact_mobile, segment
FROM case_extracts LEFT JOIN segments ON name = upper(rtrim(customer_name, ' '))
WHERE case_id IS NOT NULL AND opened_at IS NOT NULL
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY case_id)
