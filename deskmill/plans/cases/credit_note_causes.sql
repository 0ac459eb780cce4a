-- The codes and the detail line of each description that follows the template.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), coded AS (
    SELECT case_id, translate(description, ';' || chr(160) || '-?:' || chr(9), ', ') AS plain,
        regexp_extract_all(plain, '<([^<>]*)>', 1) AS codes
    FROM cases
)
SELECT case_id, nullif(codes[1], '') AS root_cause, if(codes[2] LIKE '3%', codes[2], NULL) AS cause_reason,
    list_filter(codes, lambda code: code LIKE '2%')[1] AS area,
    if(plain ILIKE '%DETALLE DE LA NC%', trim(regexp_extract(plain, '(?i)DETALLE DE LA NC([^\r\n]*)', 1), ' '), NULL)
        AS detail
FROM coded WHERE length(root_cause) = 4 OR detail IS NOT NULL
