-- Each case's reporting unit by the first rule that holds.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), units AS (
    SELECT upper(trim(replace(cells[4], chr(160), ' '), ' ')) AS name, arg_max_null(cells[5], line_no) AS unit
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 GROUP BY 1
), visits AS (
    SELECT case_id, list(DISTINCT upper(trim(new_value, ' '))) AS queues FROM case_log WHERE feed = 'historial'
    GROUP BY 1
)
SELECT case_id,
    CASE WHEN contains(upper(subject), '[TERM') THEN 'Seguimiento termómetro'
        WHEN contains(upper(subject), '[PROMO') THEN 'Abordaje carterizado'
        WHEN contains(upper(subject), '[TENTADO') THEN 'Seguimiento tentados'
        WHEN contains(upper(subject), '[BAJA POR MORA') THEN 'Seguimiento baja por mora'
        WHEN upper(o.unit) = 'USUARIOS' THEN 'Usuarios'
        WHEN list_contains(queues, 'COLA ESPECIALISTA')
            AND upper(trim(replace(owner_name, chr(160), ' '), ' ')) = 'COLA ESPECIALISTA' THEN 'Especialista'
        WHEN regexp_matches(subject, '0(07|08|09|11|12|13)\]')
            THEN 'Seguimiento de encuestas ' || coalesce(o.unit, c.unit, 'Otros')
        WHEN o.unit IS NOT NULL THEN o.unit
        WHEN list_contains(queues, 'COLA RETENCIÓN') THEN 'Isla de Retención'
        ELSE coalesce(c.unit, 'Externo') END AS reporting_unit
FROM cases
LEFT JOIN visits USING (case_id)
LEFT JOIN units o ON o.name = upper(trim(replace(owner_name, chr(160), ' '), ' '))
LEFT JOIN units c ON c.name = upper(trim(replace(created_by, chr(160), ' '), ' '))
