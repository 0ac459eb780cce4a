-- The first row of each retention case, cleaned.
SELECT line_no, cells[1]::INT AS period, replace(cells[2], 'NULL', '') AS tax_id, cells[3] AS service,
    cells[4] AS product, replace(cells[5], 'NULL', '') AS subreason,
    if(regexp_full_match(cells[6], '\d{1,9}'), cells[6]::INT, NULL) AS at_risk,
    if(instr(cells[7], '{') BETWEEN 1 AND instr(cells[7], ':'),
        substr(cells[7], instr(cells[7], '{') + 1, instr(cells[7], ':') - instr(cells[7], '{') - 1), '') AS case_ref,
    cells[1] || tax_id || service || product AS row_key
FROM sheet_rows
WHERE sheet = 'retenciones' AND row_no > 1 AND regexp_full_match(cells[1], '\d{6}') AND cells[1] >= '202601'
QUALIFY row_number() OVER (PARTITION BY cells[1], cells[2], cells[3], cells[4], cells[5] ORDER BY line_no) = 1
