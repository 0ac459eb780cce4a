-- The most frequent unit of each seat and day.
WITH votes AS (
    SELECT try_cast(seat_id AS BIGINT) AS seat_no, snapshot_date AS unit_date, trim(platform, ' ') AS written,
        CASE WHEN written ILIKE '%triada%' THEN 'Triadas'
            WHEN upper(written) = written THEN left(written, 1) || lower(substr(written, 2)) ELSE written END AS unit
    FROM seat_days WHERE regexp_full_match(seat_id, ' *\d+ *') AND written <> ''
), units AS (
    SELECT seat_no, unit_date, unit FROM votes GROUP BY seat_no, unit_date, unit
    QUALIFY row_number() OVER (PARTITION BY seat_no, unit_date ORDER BY count(*) DESC, unit) = 1
)
SELECT * FROM units WHERE seat_no IS NOT NULL
