-- The columns that each file's header lacks, adds or has elsewhere than declared.
WITH layouts(sheet, declared) AS (VALUES
    ('ventas', ['order_no', 'entered', 'enabled', 'tax_id', 'status', 'units', 'employee_id', 'supervisor', 'service']),
    ('senales', ['entered', 'employee_id', 'tax_id', 'customer', 'service', 'remark']),
    ('contactos', ['contact_id', 'tax_id', 'name', 'role', 'phone', 'mobile', 'legal_rep', 'created'])
), headers AS (
    SELECT sheet, file_name, coalesce(arg_min_null(cells, line_no) FILTER (row_no = 1), []) AS header
    FROM sheet_rows GROUP BY ALL
), placed AS (
    SELECT DISTINCT sheet, file_name, column_name, list_position(declared, column_name) AS expected_position,
        list_position(header, column_name) AS found_position
    FROM headers JOIN layouts USING (sheet), unnest(declared || header) AS names(column_name)
    WHERE column_name IS NOT NULL
)
SELECT sheet, file_name, column_name,
    CASE WHEN found_position IS NULL THEN 'MISSING' WHEN expected_position IS NULL THEN 'EXTRA' ELSE 'MOVED' END
        AS problem,
    expected_position, found_position
FROM placed WHERE expected_position IS DISTINCT FROM found_position
