-- Each case's last description, with its first and last extract.
SELECT case_id, last(description ORDER BY extracted_at, line_no) AS description, min(extracted_at) AS inserted_at,
    max(extracted_at) AS updated_at
FROM case_extracts WHERE case_id IS NOT NULL GROUP BY case_id
