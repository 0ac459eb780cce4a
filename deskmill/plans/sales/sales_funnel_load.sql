-- The accepted orders with corrected seller, supervisor and evaluation date.
WITH fixes AS (
    SELECT cells[1] AS wrong, arg_max(cells[2], line_no) AS fixed
    FROM sheet_rows WHERE sheet = 'correcciones' AND row_no > 1 AND cells[2] IS NOT NULL GROUP BY ALL
), orders_sold AS (
    SELECT line_no, cells,
        list_transform(cells[2:3],
            lambda c: CASE WHEN regexp_full_match(c, '\d{4}-\d\d-\d\d 00:00:00|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(c, ['%Y-%m-%d 00:00:00', '%d/%m/%Y'])::DATE END) AS dates,
        upper(trim(cells[5], ' ')) AS status, try_cast(cells[6] AS INT) AS units,
        left(translate(cells[4], '.- ', ''), -1) AS customer_no
    FROM sheet_rows
    WHERE sheet = 'ventas' AND row_no > 1 AND dates[1] IS NOT NULL
        AND (cells[6] IS NULL OR regexp_full_match(cells[6], '\d{1,9}(\.0)?'))
), supervisors AS (
    SELECT upper(rtrim(cells[4], ' ')) AS name, arg_max_null(cells[2], line_no) AS supervisor_id
    FROM sheet_rows WHERE sheet = 'dotacion' AND row_no > 1 GROUP BY ALL
)
SELECT line_no, cells[1] AS order_no, dates[1] AS entered,
    coalesce(if(status = 'TERMINADO', dates[2], NULL), dates[1]) AS evaluated_on, status, units, customer_no,
    coalesce(fixed, trim(cells[7], ' ')) AS employee_id, supervisor_id
FROM orders_sold
LEFT JOIN fixes ON wrong = trim(cells[7], ' ')
LEFT JOIN supervisors ON name = upper(rtrim(cells[8], ' '))
