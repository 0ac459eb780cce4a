-- The valid credit notes of all reports, without footers and with corrected agents.
WITH fixes AS (
    SELECT cells[1] AS wrong, arg_max(cells[2], line_no) AS fixed
    FROM sheet_rows WHERE sheet = 'correcciones' AND row_no > 1 AND cells[2] IS NOT NULL GROUP BY ALL
), body AS (
    SELECT line_no, cells,
        if(regexp_full_match(cells[4], '\d{4}-\d\d-\d\d'), try_cast(cells[4] AS DATE), NULL) AS issued
    FROM sheet_rows WHERE sheet = 'notas_credito' AND row_no > 1
    WINDOW from_end AS (PARTITION BY file_name ORDER BY row_no DESC, line_no DESC)
    QUALIFY row_number() OVER from_end > 10 OR NOT bool_and(coalesce(
        coalesce(list_count(cells), 0) = 0 OR cells[1] = 'Total' OR cells[1] LIKE 'Filtros aplicad%', false))
            OVER from_end
)
SELECT line_no, strftime(issued, '%Y%m')::INT AS period, cells[1] AS tax_id, cells[2] AS customer, cells[3] AS folio,
    issued,
    cells[5]::DOUBLE AS net, cells[6]::DOUBLE AS vat, cells[7]::DOUBLE AS total, coalesce(fixed, cells[8]) AS agent
FROM body LEFT JOIN fixes ON wrong = cells[8]
WHERE cells[1] IS NOT NULL AND issued IS NOT NULL
    AND len(list_filter(cells[5:7], lambda amount: NOT regexp_full_match(amount, '-?\d+(\.\d+)?'))) = 0
