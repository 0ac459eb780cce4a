-- Each contact's customer id from the first of six sources that offers one.
WITH calls AS (
    SELECT line_no, start_at::DATE AS day,
        if(regexp_matches(tax_id, '[0-9]'), upper(translate(tax_id, '.- ', '')), NULL) AS id,
        if(trim(phone, ' ') = '', NULL, if(regexp_full_match(phone, '\+?56\d{9}|\d9\d{8}'), right(phone, 9), phone))
            AS number
    FROM traffic
), contacts AS (
    SELECT replace(trim(cell, ' '), '.0', '') AS number, max(upper(translate(cells[2], '.- ', ''))) AS id
    FROM sheet_rows, unnest(cells[5:6]) AS listed(cell)
    WHERE sheet = 'contactos' AND row_no > 1 AND regexp_matches(cells[2], '[0-9]') GROUP BY ALL
), days AS (
    SELECT number, day, max(id) AS id FROM calls GROUP BY ALL
), numbers AS (
    SELECT number, max(id) AS id, count(DISTINCT id) AS ids FROM calls GROUP BY ALL
), lines AS (
    SELECT kind, phone, max(upper(translate(tax_id, '.- ', ''))) AS id
    FROM installed_base WHERE regexp_matches(tax_id, '[0-9]') GROUP BY ALL
)
SELECT line_no, coalesce(c.id, k.id, d.id, n.id, m.id, f.id) AS customer_id,
    CASE WHEN c.id IS NOT NULL THEN 'own' WHEN k.id IS NOT NULL THEN 'contact' WHEN d.id IS NOT NULL THEN 'same_day'
        WHEN ids = 1 THEN 'unique' WHEN ids > 1 THEN 'any'
        WHEN m.id IS NOT NULL THEN 'mobile' WHEN f.id IS NOT NULL THEN 'fixed' END AS source
FROM calls c
LEFT JOIN contacts k ON k.number = c.number
LEFT JOIN days d ON d.number = c.number AND d.day = c.day
LEFT JOIN numbers n ON n.number = c.number
LEFT JOIN lines m ON m.phone = c.number AND m.kind = 'MOVIL'
LEFT JOIN lines f ON f.phone = c.number AND f.kind = 'FIJO'
