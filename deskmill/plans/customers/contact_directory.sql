-- The authorised contacts, trimmed and typed, without rejected rows.
WITH trimmed AS (
    SELECT line_no, list_transform(cells, lambda c: nullif(trim(c, ' '), '')) AS cell
    FROM sheet_rows WHERE sheet = 'contactos' AND row_no > 1
), contacts AS (
    SELECT line_no, cell[1] AS contact_id, cell[2] AS tax_id, cell[3] AS name, left(cell[4], 100) AS role,
        replace(cell[5], '.0', '') AS phone, replace(cell[6], '.0', '') AS mobile,
        CASE WHEN upper(cell[7]) IN ('TRUE', '1') THEN 1 WHEN upper(cell[7]) IN ('FALSE', '0') THEN 0 END AS legal_rep,
        if(regexp_full_match(cell[8], '\d\d?/\d\d?/\d{4}'), try_strptime(cell[8], '%d/%m/%Y')::DATE, NULL) AS created
    FROM trimmed
    WHERE (cell[8] IS NULL OR created IS NOT NULL) AND coalesce(length(cell[3]), 0) <= 50
)
SELECT * FROM contacts
