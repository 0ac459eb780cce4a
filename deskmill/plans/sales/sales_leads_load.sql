-- Every lead, cleaned and repaired, with the first column that is too long.
WITH fixes AS (
    SELECT cells[1] AS wrong, arg_max(cells[2], line_no) AS fixed
    FROM sheet_rows WHERE sheet = 'correcciones' AND row_no > 1 AND cells[2] IS NOT NULL GROUP BY ALL
), form AS (
    SELECT line_no,
        list_transform(cells, lambda c: nullif(trim(regexp_replace(c, '[\t\r\n]', ' ', 'g'), ' '), '')) AS cell,
        coalesce(regexp_full_match(cell[4], '\d{6,9}-?[\dkK]'), false)
            AND NOT coalesce(regexp_full_match(cell[3], '\d{6,9}-?[\dkK]'), false) AS swapped
    FROM sheet_rows WHERE sheet = 'senales' AND row_no > 1
), leads AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(cell[1], '\d{4}-\d\d-\d\d 00:00:00|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cell[1], ['%Y-%m-%d 00:00:00', '%d/%m/%Y'])::DATE END AS entered,
        coalesce(fixed, cell[2]) AS employee_id,
        if(swapped, cell[4], cell[3]) AS tax_id, if(swapped, cell[3], cell[4]) AS customer,
        cell[5] AS service, cell[6] AS remark,
        CASE WHEN length(employee_id) > 15 THEN 'employee_id' WHEN length(tax_id) > 15 THEN 'tax_id'
            WHEN length(customer) > 100 THEN 'customer' WHEN length(service) > 50 THEN 'service'
            WHEN length(remark) > 800 THEN 'remark' END AS rejected_for
    FROM form LEFT JOIN fixes ON wrong = cell[2]
)
SELECT * FROM leads
