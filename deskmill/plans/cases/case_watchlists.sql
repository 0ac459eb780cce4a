-- The listed cases of every file whose header has the three columns.
WITH headers AS (
    SELECT sheet, file_name, arg_min_null(cells, line_no) AS header FROM sheet_rows WHERE row_no = 1 GROUP BY ALL
), listed AS (
    SELECT line_no, sheet, cells[list_position(header, 'Caso')] AS number,
        cells[list_position(header, 'Fecha')] AS stamp, cells[list_position(header, 'Causa Raiz')] AS cause
    FROM sheet_rows JOIN headers USING (sheet, file_name)
    WHERE sheet IN ('lista_gerencia', 'lista_escalamiento', 'lista_cierre', 'lista_atencion') AND row_no > 1
        AND list_has_all(header, ['Caso', 'Fecha', 'Causa Raiz'])
)
SELECT line_no, sheet AS list_name, replace(number, '.0', '')::BIGINT AS case_id,
    if(regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), try_strptime(stamp, '%Y-%m-%d %H:%M:%S')::DATE, NULL)
        AS listed_on,
    left(regexp_replace(cause, '[^\x00-\x7f\xa0-\xff€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g'), 255) AS root_cause
FROM listed WHERE regexp_full_match(number, '\d{1,15}(\.0)?')
