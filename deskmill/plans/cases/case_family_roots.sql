-- Each case's root, found by walking down from the roots; what is never reached lies on or below a cycle.
WITH RECURSIVE cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), below AS (
    SELECT case_id, case_id AS root_case_id, 0 AS depth FROM cases
    WHERE coalesce(parent_case_id, 0) IN (0, case_id) OR parent_case_id NOT IN (SELECT case_id FROM cases)
    UNION ALL
    SELECT c.case_id, root_case_id, depth + 1
    FROM below b JOIN cases c ON nullif(c.parent_case_id, 0) = b.case_id AND c.case_id <> b.case_id
)
SELECT case_id, root_case_id, depth, if(depth IS NULL, NULL, count(*) OVER (PARTITION BY root_case_id)) AS family_size,
    depth IS NULL AS in_cycle
FROM cases LEFT JOIN below USING (case_id)
