-- The funnel per agent and month, each order going to its customer's latest lead of the 90 days before.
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
), chances AS (
    SELECT line_no AS lead_no, employee_id, entered, nullif(left(translate(tax_id, '.- ', ''), -1), '') AS customer_no
    FROM leads WHERE rejected_for IS NULL
    QUALIFY customer_no IS NULL OR entered IS NULL
        OR row_number() OVER (PARTITION BY customer_no, entered ORDER BY employee_id IS NULL, line_no) = 1
), sales AS (
    SELECT * FROM orders_sold
    QUALIFY cells[1] IS NULL OR row_number() OVER (PARTITION BY cells[1] ORDER BY line_no DESC) = 1
), credited AS (
    SELECT lead_no, dates[1] - entered AS days, status = 'TERMINADO' AS completed, units
    FROM sales JOIN chances USING (customer_no) WHERE days BETWEEN 0 AND 90
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY days) = 1
), outcomes AS (
    SELECT lead_no, employee_id, entered, count(days) AS placed, count(*) FILTER (completed) AS won,
        coalesce(sum(units) FILTER (completed), 0) AS sold, min(days) AS days
    FROM chances LEFT JOIN credited USING (lead_no) GROUP BY 1, 2, 3
)
SELECT employee_id, strftime(entered, '%Y%m')::INT AS period, count(*) AS leads,
    count(*) FILTER (placed > 0) AS converted_leads, count(*) FILTER (won > 0) AS won_leads,
    sum(placed)::BIGINT AS orders, sum(won)::BIGINT AS completed_orders, sum(sold)::BIGINT AS units_sold,
    converted_leads / count(*) AS conversion_rate, avg(days) AS mean_days_to_order
FROM outcomes GROUP BY 1, 2
