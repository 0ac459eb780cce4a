-- The status of every sheet file, and the expected sheets that have none.
SELECT sheet, file_name, max(modified_at) AS modified_at, count(*) FILTER (row_no > 1) AS data_rows,
    CASE WHEN max(modified_at) < TIMESTAMP '2026-07-01 03:30:00' THEN 'STALE' WHEN data_rows = 0 THEN 'EMPTY'
        ELSE 'OK' END AS status
FROM sheet_rows GROUP BY sheet, file_name
UNION ALL
SELECT name, '', NULL, 0, 'MISSING'
FROM unnest(['ventas', 'senales', 'notas_credito', 'contactos', 'metas']) AS expected(name)
WHERE name NOT IN (SELECT sheet FROM sheet_rows)
