-- Each case's creator and the employee behind its latest log row.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), people AS (
    SELECT upper(trim(replace(cells[4], chr(160), ' '), ' ')) AS name, arg_max(cells[2], line_no) AS id
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 AND cells[2] IS NOT NULL GROUP BY 1
), actions AS (
    SELECT case_id, last(id ORDER BY logged_at, id) AS last_actor_id, max(logged_at) AS last_action_at
    FROM case_log JOIN people ON name = upper(trim(replace(author, chr(160), ' '), ' '))
    WHERE logged_at IS NOT NULL GROUP BY case_id
)
SELECT case_id, id AS creator_id, last_actor_id, last_action_at
FROM cases
LEFT JOIN people ON name = upper(trim(replace(created_by, chr(160), ' '), ' '))
LEFT JOIN actions USING (case_id)
