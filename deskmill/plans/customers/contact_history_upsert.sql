-- The last landed values of each contact change, with its first and last file.
SELECT cells[1] AS history_id, cells[2] AS contact_id, cells[3] AS field, cells[4] AS old_value, cells[5] AS new_value,
    first_value(file_name) OVER (PARTITION BY cells[1] ORDER BY line_no) AS first_file, file_name AS last_file
FROM sheet_rows WHERE sheet = 'cambios' AND row_no > 1 AND cells[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY line_no DESC) = 1
