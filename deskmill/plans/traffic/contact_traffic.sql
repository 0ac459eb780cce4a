-- Every routed traffic row with its number, service, day and the employee on its seat.
WITH seats AS (
    SELECT * REPLACE (trim(seat_id, ' ') AS seat_id) FROM seat_days
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, trim(seat_id, ' ') ORDER BY line_no DESC) = 1
), routed AS (
    SELECT *,
        CASE WHEN feed <> 'ATENDIDA' THEN feed
            WHEN media = 'VOICE' AND interaction_type = 'INBOUND' THEN 'INBOUND'
            WHEN media = 'CHAT' AND interaction_type = 'INBOUND_WSP' THEN 'CHAT' END AS target,
        CASE WHEN feed <> 'OUTBOUND' OR trim(phone, ' ') <> '' THEN phone WHEN trim(ani, ' ') <> '' THEN ani END AS raw,
        if(regexp_full_match(raw, '\+?56\d{9}|\d9\d{8}'), right(raw, 9), raw) AS national,
        if(feed IN ('ATENDIDA', 'CROSS_INBOUND'), agent_start_at, start_at)::DATE AS contact_date
    FROM traffic WHERE regexp_full_match(period, '\d{6}')
)
SELECT r.line_no, period::INT AS period, target, if(feed = 'OUTBOUND', left(r.national, 9), r.national) AS number,
    CASE WHEN pcrc ILIKE 'TRIADA%' THEN 'TRIADAS' WHEN pcrc ILIKE 'RETENCION%' THEN 'RETENCIONES'
        WHEN pcrc ILIKE 'PYMES CAR%' THEN 'CARTERIZADOS' WHEN pcrc ILIKE 'PLAT USUA%' THEN 'USUARIOS' END AS service,
    contact_date, employee_id
FROM routed r LEFT JOIN seats ON snapshot_date = contact_date AND seat_id = left(login_id, 8)
WHERE target IS NOT NULL
