-- Every finished case, all reasons not to survey it, and its rank among its customer's clear cases of the month.
WITH cases AS (
    SELECT *, nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id,
        coalesce(resolved_at, closed_at) AS ended_at
    FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), seats AS (
    SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, arg_max_null(owner_seat, line_no) AS seat
    FROM portfolio_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM portfolio_snapshots) GROUP BY 1
), identified AS (
    SELECT nullif(trim(seat_id, ' '), '')
    FROM seat_days WHERE snapshot_date = (SELECT max(snapshot_date) FROM seat_days)
    GROUP BY 1 HAVING trim(arg_max_null(agent_tax_id, line_no), ' ') <> ''
), surveyed_staff AS (
    SELECT cells[2] FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1
    GROUP BY 1 HAVING contains(upper(arg_max_null(cells[5], line_no)), 'CARTERIZADO')
), introductions AS (
    SELECT nullif(upper(trim(conversation_id, ' ')), '')
    FROM mail_log JOIN {{mail_subject_groups}} USING (line_no) WHERE subject_group = 'PRESENTACIÓN'
), trainees AS (
    SELECT seat_id, snapshot_date FROM {{seat_roster}} WHERE snapshot_date - joined_on BETWEEN 0 AND 29
), judged AS (
    SELECT case_id, customer_id, ended_at, list_filter([
        if(upper(trim(to_address, ' ')) IN (FROM introductions), 'PRESENTACION SM', NULL),
        if(case_id IN (SELECT case_id FROM {{case_owner_attribution}} WHERE employee_id IN (FROM surveyed_staff)),
            NULL, 'PROGRAMA RESPONSABLE DIFERENTE A CARTERIZADOS'),
        if(case_id IN (SELECT case_id FROM {{comment_tags}} WHERE tag IN ('[1173]', '[1174]')),
            'NO AMERITA CIERRE ASEGURADO', NULL),
        if(seat IN (FROM identified), NULL, 'SM SIN RUT'),
        if(EXISTS (FROM trainees WHERE seat_id = seat AND snapshot_date = opened_at::DATE), 'CONEXION OJT', NULL)
    ], lambda label: label IS NOT NULL) AS reasons
    FROM cases LEFT JOIN seats USING (customer_id)
    WHERE status IN ('Cerrado', 'Resuelto', 'Finalizado') AND ended_at IS NOT NULL
)
SELECT *, if(reasons = [] AND customer_id IS NOT NULL,
    row_number() OVER (PARTITION BY customer_id, strftime(ended_at, '%Y%m'), reasons ORDER BY ended_at, case_id),
    NULL)::INT AS customer_rank
FROM judged
