-- Each case's children by type, its inherited origin and whether it is counted.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), typed AS (
    SELECT c.case_id, c.parent_case_id, c.case_type, c.origin, count(k.case_id) AS children,
        count(*) FILTER (k.case_type = 'Caso Agrupador') AS grouping_children,
        count(*) FILTER (k.case_type = 'Caso Comercial II') AS commercial2_children,
        count(*) FILTER (k.case_type = 'Caso Interno') AS internal_children,
        count(*) FILTER (k.case_type = 'Caso Comercial') AS commercial_children,
        list(DISTINCT k.case_type)
            FILTER (k.case_type IN ('Caso Agrupador', 'Caso Comercial II', 'Caso Interno', 'Caso Comercial')) AS kinds,
        if(len(kinds) = 1, kinds[1], NULL) AS children_type
    FROM cases c LEFT JOIN cases k ON nullif(k.parent_case_id, 0) = c.case_id
    GROUP BY 1, 2, 3, 4
)
SELECT c.case_id, c.grouping_children, c.commercial2_children, c.internal_children, c.commercial_children,
    c.children_type, coalesce(p.origin, c.origin) AS origin,
    coalesce(c.case_type = 'Caso Interno' AND p.case_type IN ('Caso Agrupador', 'Caso Comercial II')
        AND p.children_type = 'Caso Interno', false) AS excluded,
    coalesce(NOT excluded AND (c.children = 0 OR c.children_type = 'Caso Interno' AND c.case_type <> 'Caso Interno'),
        false) AS counted
FROM typed c LEFT JOIN typed p ON p.case_id = nullif(c.parent_case_id, 0)
