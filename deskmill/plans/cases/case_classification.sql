-- Each case's line group, product, channel and portfolio unit.
WITH cases AS (
    SELECT *, upper(rtrim(business_line, ' ')) AS line FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), customers AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer, sub_segment FROM portfolio_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM portfolio_snapshots)
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY line_no DESC) = 1
)
SELECT c.case_id,
    CASE WHEN c.line IN ('MÓVILES', 'MÓVIL') THEN 'Móviles'
        WHEN c.line IN ('FIJA', 'VOZ FIJA', 'SERVICIOS MULTIMEDIA (TV)') THEN 'Fija'
        WHEN c.line <> '' THEN 'Otros' END AS line_group,
    CASE WHEN c.line = 'DATOS' THEN 'DATOS' WHEN c.line = 'SERVICIOS MULTIMEDIA (TV)' THEN 'TV'
        WHEN c.line IS NOT NULL THEN 'VOZ' END AS product_type,
    CASE WHEN upper(rtrim(c.created_by, ' ')) = 'BUZÓN AUTOMÁTICO' THEN 'Email2case'
        WHEN regexp_full_match(coalesce(p.origin, c.origin), '(?i)(llamada( entrante| saliente)?|call center) *')
            THEN 'Llamada'
        WHEN regexp_full_match(coalesce(p.origin, c.origin), '(?i)(chat|whatsapp) *') THEN 'Chat/WhatsApp'
        ELSE 'Correo' END AS channel,
    customer IS NOT NULL AS in_portfolio,
    CASE WHEN sub_segment ILIKE '%triada%' THEN 'Triadas' WHEN sub_segment IS NOT NULL THEN 'Carterizados'
        ELSE 'Externo' END AS portfolio_unit
FROM cases c
LEFT JOIN cases p ON p.case_id = nullif(c.parent_case_id, 0)
LEFT JOIN customers ON customer = upper(translate(c.tax_id, '.- ', ''))
