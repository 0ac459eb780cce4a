-- Each mail's case numbers by the extracts before June, and by all of them.
WITH cases AS (
    SELECT * FROM case_extracts, unnest([true, false]) AS views(early)
    WHERE case_id IS NOT NULL AND (NOT early OR extracted_at < DATE '2026-06-01')
    QUALIFY row_number() OVER (PARTITION BY early, case_id ORDER BY line_no DESC) = 1
), links AS (
    SELECT upper(trim(to_address, ' ')) AS conversation,
        string_agg(case_id::VARCHAR, '; ' ORDER BY opened_at NULLS FIRST, case_id) FILTER (early) AS previous_numbers,
        string_agg(case_id::VARCHAR, '; ' ORDER BY opened_at NULLS FIRST, case_id) FILTER (NOT early) AS case_numbers
    FROM cases WHERE case_type = 'Caso Comercial II' AND regexp_full_match(to_address, ' *[0-9a-fA-F]{32} *') GROUP BY 1
)
SELECT line_no, previous_numbers, case_numbers, previous_numbers IS DISTINCT FROM case_numbers AS changed
FROM mail_log LEFT JOIN links ON conversation = upper(trim(conversation_id, ' '))
