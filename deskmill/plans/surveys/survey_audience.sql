-- The cases finished in June, why each is excluded, and each customer's first eligible one.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), finished AS (
    SELECT case_id, nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id,
        coalesce(resolved_at, closed_at) AS ended_at, contact_email, subject,
        '56' || replace(CASE WHEN trim(contact_mobile, ' ') <> '' THEN contact_mobile
            WHEN trim(contact_phone, ' ') <> '' THEN contact_phone END, '.0', '') AS phone
    FROM cases WHERE status IN ('Cerrado', 'Resuelto', 'Finalizado') AND strftime(ended_at, '%Y%m') = '202606'
), portfolio AS (
    SELECT upper(translate(tax_id, '.- ', '')) AS customer_id, arg_max_null(sub_segment, line_no) AS sub_segment
    FROM portfolio_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM portfolio_snapshots) GROUP BY 1
), judged AS (
    SELECT case_id, customer_id, ended_at, phone,
        CASE WHEN customer_id IN (SELECT upper(translate(tax_id, '.- ', '')) FROM survey_answers
                WHERE strftime(answered_at, '%Y%m') = '202606') THEN 'CLIENTE ENCUESTADO'
            WHEN sub_segment IS NULL THEN 'NO SE ENCUENTRA EN CARTERA'
            WHEN sub_segment ILIKE '%triada%' THEN 'CLIENTE DE TRIADA'
            WHEN contact_email ILIKE '%@mesa.example' THEN 'CORREO INTERNO'
            WHEN case_id IN (SELECT parent_case_id FROM cases) THEN 'CASO PADRE'
            WHEN subject ILIKE '%prueba%' THEN 'CASOS DE PRUEBA CALIDAD'
            WHEN phone IS NULL THEN 'SIN IV' END AS exclusion
    FROM finished LEFT JOIN portfolio USING (customer_id)
)
SELECT *,
    exclusion IS NULL AND row_number() OVER (PARTITION BY customer_id, exclusion ORDER BY ended_at, case_id) = 1
        AS selected
FROM judged
