-- Each message's seat, coordinator and the seat's unit as of its day.
WITH timed AS (
    SELECT *,
        if(regexp_full_match(utc_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
            timezone('UTC', try_cast(utc_text AS TIMESTAMPTZ)), NULL) AS sent_utc
    FROM mail_log
), messages AS (
    SELECT * FROM timed WHERE mailbox IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY line_no) = 1 AND sent_utc IS NOT NULL
), votes AS (
    SELECT try_cast(seat_id AS BIGINT) AS seat_no, snapshot_date AS unit_date, trim(platform, ' ') AS written,
        CASE WHEN written ILIKE '%triada%' THEN 'Triadas'
            WHEN upper(written) = written THEN left(written, 1) || lower(substr(written, 2)) ELSE written END AS unit
    FROM seat_days WHERE regexp_full_match(seat_id, ' *\d+ *') AND written <> ''
), units AS (
    SELECT seat_no, unit_date, unit FROM votes GROUP BY seat_no, unit_date, unit
    QUALIFY row_number() OVER (PARTITION BY seat_no, unit_date ORDER BY count(*) DESC, unit) = 1
), seated AS (
    SELECT line_no, sent_utc::DATE AS sent_on,
        51030000 + try_cast(regexp_extract(mailbox, '(?i)^ *SM(\d{1,9})@mesa\.example *$', 1) AS BIGINT) AS seat_no,
        regexp_replace(regexp_replace(file_name, '(?i)^Registro_', ''), '\.[^.]*$', '') AS stem
    FROM messages
)
SELECT line_no, m.seat_no, nullif(trim(replace(stem, '_', ' '), ' '), '') AS coordinator, unit, unit_date
FROM seated m ASOF LEFT JOIN units u ON u.seat_no = m.seat_no AND sent_on >= unit_date
