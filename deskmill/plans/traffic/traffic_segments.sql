-- Each contact's segment in the snapshot valid on its day, its queue segment and its authorised flag.
WITH dated AS (
    SELECT t.*, snapshot_date
    FROM traffic t
    ASOF LEFT JOIN (SELECT DISTINCT snapshot_date FROM portfolio_snapshots) ON start_at::DATE >= snapshot_date
), customers AS (
    SELECT snapshot_date, replace(nullif(upper(translate(tax_id, '.- ', '')), ''), 'K', '1') AS id,
        arg_max_null(segment, line_no) AS listed_segment
    FROM portfolio_snapshots GROUP BY ALL
), numbers AS (
    SELECT DISTINCT replace(trim(unnest(cells[5:6]), ' '), '.0', '') AS number
    FROM sheet_rows WHERE sheet = 'contactos' AND row_no > 1
)
SELECT line_no, coalesce(listed_segment, '') AS segment,
    CASE WHEN pcrc IS NULL OR pcrc NOT ILIKE 'TRIADA%' THEN segment
        WHEN contains(upper(virtual_queue), 'TRIADAS_NO_CARTERIZADOS') THEN 'PYME'
        WHEN contains(upper(virtual_queue), 'TRIADAS_MICRO') THEN 'MICRO' ELSE 'REVISAR' END AS queue_segment,
    coalesce(trim(number, ' ') <> '', false) AS authorised
FROM dated d
LEFT JOIN customers c ON c.snapshot_date = d.snapshot_date
    AND id = replace(upper(translate(tax_id, '.- ', '')), 'K', '1')
LEFT JOIN numbers ON number = ani
