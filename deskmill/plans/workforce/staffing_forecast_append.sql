-- The rows inside the seven blocks of every forecast grid.
SELECT line_no, file_name, block, row_no - first_row + 1 AS slot_no, cells[2] AS day_text, cells[3] AS weekday,
    cells[4] AS slot, cells[5] AS unit, cells[6] AS calls, cells[8] AS handle_time, cells[9] AS workload,
    cells[12] AS agents, cells[16] AS staff, 0.15::DECIMAL(3, 2) AS shrinkage
FROM sheet_rows
JOIN (VALUES (1, 3), (2, 52), (3, 101), (4, 150), (5, 199), (6, 248), (7, 297)) AS blocks(block, first_row)
    ON row_no BETWEEN first_row AND first_row + 47
WHERE sheet = 'curva'
