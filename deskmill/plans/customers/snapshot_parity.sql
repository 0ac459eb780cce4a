-- Missing customers and differing cells between the two newest portfolio snapshots.
WITH customers AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id,
        dense_rank() OVER (ORDER BY snapshot_date DESC) AS age,
        [customer_name, segment, sub_segment, owner_seat, premium, mark::VARCHAR] AS cells
    FROM portfolio_snapshots
    QUALIFY customer_id IS NOT NULL
        AND row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY line_no DESC) = 1
), paired AS (
    SELECT customer_id, base.cells AS base_cells, newer.cells AS new_cells
    FROM (FROM customers WHERE age = 2) base FULL JOIN (FROM customers WHERE age = 1) newer USING (customer_id)
), compared AS (
    SELECT customer_id,
        unnest(['customer_name', 'segment', 'sub_segment', 'owner_seat', 'premium', 'mark']) AS column_name,
        'CHANGED' AS kind, unnest(base_cells) AS base_value, unnest(new_cells) AS new_value
    FROM paired WHERE base_cells IS NOT NULL AND new_cells IS NOT NULL
)
SELECT * FROM compared
WHERE base_value IS DISTINCT FROM new_value
    AND if(column_name = 'mark', coalesce(abs(base_value::BIGINT - new_value::BIGINT) > 1, true), true)
UNION ALL
SELECT customer_id, '', if(new_cells IS NULL, 'ONLY_BASE', 'ONLY_NEW'), NULL, NULL
FROM paired WHERE base_cells IS NULL OR new_cells IS NULL
