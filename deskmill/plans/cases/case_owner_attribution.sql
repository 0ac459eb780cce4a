-- Each case's responsible employee by the first of four rules that finds one.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), staff AS (
    SELECT line_no, cells[1] AS period, cells[2] AS id, upper(trim(replace(cells[4], chr(160), ' '), ' ')) AS name
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 AND cells[2] IS NOT NULL
), people AS (
    SELECT name, arg_max(id, line_no) AS id FROM staff GROUP BY name
), signers AS (
    SELECT case_id, last(id ORDER BY logged_at, id) AS id
    FROM case_log JOIN staff ON period = strftime(logged_at, '%Y%m') AND contains(body, '[' || id || ']')
    WHERE feed = 'comentario' AND id <> '' GROUP BY case_id
), setters AS (
    SELECT case_id, new_value AS status, first(author ORDER BY logged_at DESC, author DESC NULLS LAST) AS author
    FROM case_log WHERE feed = 'historial' AND field_name = 'Estado' AND logged_at IS NOT NULL GROUP BY 1, 2
), managers AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id, arg_max_null(owner_name, line_no) AS manager
    FROM portfolio_snapshots GROUP BY 1
), candidates AS (
    SELECT c.case_id, signers.id AS by_comment,
        coalesce(c.status IN ('Cerrado', 'Resuelto', 'Finalizado', 'Cancelado', 'Canceled', 'Rechazado'), false)
            AS ended,
        if(ended, t.id, NULL) AS by_transition, if(ended, NULL, o.id) AS by_owner,
        if(NOT ended AND origin = 'Correo', m.id, NULL) AS by_portfolio
    FROM cases c
    LEFT JOIN signers USING (case_id)
    LEFT JOIN setters USING (case_id, status)
    LEFT JOIN managers ON customer_id = upper(translate(tax_id, '.- ', ''))
    LEFT JOIN people t ON t.name = upper(trim(replace(author, chr(160), ' '), ' '))
    LEFT JOIN people o ON o.name = upper(trim(replace(owner_name, chr(160), ' '), ' '))
    LEFT JOIN people m ON m.name = upper(trim(replace(manager, chr(160), ' '), ' '))
)
SELECT case_id,
    CASE WHEN by_comment IS NOT NULL THEN 'COMMENT' WHEN by_transition IS NOT NULL THEN 'TRANSITION'
        WHEN by_owner IS NOT NULL THEN 'OWNER' WHEN by_portfolio IS NOT NULL THEN 'PORTFOLIO'
            ELSE 'EXTERNAL' END AS rule,
    coalesce(by_comment, by_transition, by_owner, by_portfolio) AS employee_id
FROM candidates
