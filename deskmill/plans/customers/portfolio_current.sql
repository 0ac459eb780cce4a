-- The newest portfolio with staff names from the newest seat sheet, and each row's first problem.
WITH roster AS (
    SELECT line_no, nullif(trim(seat_id, ' '), '') AS seat, nullif(trim(agent_tax_id, ' '), '') AS person,
        upper(nullif(trim(agent_name, ' '), '')) AS name, nullif(trim(employee_id, ' '), '') AS employee
    FROM seat_days WHERE snapshot_date = (SELECT max(snapshot_date) FROM seat_days)
), by_seat AS (
    SELECT * FROM roster QUALIFY row_number() OVER (PARTITION BY seat ORDER BY line_no DESC) = 1
), by_person AS (
    SELECT * FROM roster QUALIFY row_number() OVER (PARTITION BY person ORDER BY line_no DESC) = 1
), enriched AS (
    SELECT p.line_no, nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id,
        replace(sub_segment, 'Triadas', 'Triada') AS sub_segment,
        coalesce(o.name, owner_name) AS owner_name, coalesce(b.name, backup_name) AS backup_name,
        coalesce(t.name, third_name) AS third_name, coalesce(s.name, supervisor_name) AS supervisor_name,
        o.employee AS owner_employee_id
    FROM portfolio_snapshots p
    LEFT JOIN by_seat o ON o.seat = owner_seat
    LEFT JOIN by_seat b ON b.seat = backup_seat
    LEFT JOIN by_seat t ON t.seat = third_seat
    LEFT JOIN by_person s ON s.person = supervisor_tax_id
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM portfolio_snapshots)
)
SELECT *,
    CASE WHEN customer_id IS NULL THEN 'NO_ID' WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'DUPLICATE'
        WHEN owner_employee_id IS NULL THEN 'NO_OWNER' WHEN owner_name IS NULL THEN 'NO_NAME' END AS problem
FROM enriched
