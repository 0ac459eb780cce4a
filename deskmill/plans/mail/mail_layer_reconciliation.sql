-- What became of each file's raw rows.
WITH timed AS (
    SELECT *,
        if(regexp_full_match(utc_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
            timezone('UTC', try_cast(utc_text AS TIMESTAMPTZ)), NULL) AS sent_utc
    FROM mail_log
), classed AS (
    SELECT file_name, coalesce(trim(mailbox, ' ') = '' OR trim(direction, ' ') = '', true) AS unknown_member,
        NOT EXISTS (
            FROM seat_days
            WHERE regexp_full_match(seat_id, ' *\d+ *') AND trim(platform, ' ') <> ''
                AND snapshot_date <= sent_utc::DATE AND try_cast(seat_id AS BIGINT) - 51030000
                    = try_cast(regexp_extract(mailbox, '(?i)^ *SM(\d{1,9})@mesa\.example *$', 1) AS BIGINT)
        ) AS unknown_unit,
        CASE WHEN mailbox IS NULL THEN 'template'
            WHEN line_no > min(line_no) FILTER (mailbox IS NOT NULL) OVER (PARTITION BY message_id) THEN 'repeated'
            WHEN sent_utc IS NULL THEN 'unreadable' ELSE 'fact' END AS fate
    FROM timed
)
SELECT file_name, count(*) AS raw_rows, count(*) FILTER (fate = 'template') AS template_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows, count(*) FILTER (fate = 'unreadable') AS unreadable_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows,
    count(*) FILTER (fate = 'fact' AND unknown_member) AS unknown_key_rows,
    count(*) FILTER (fate = 'fact' AND unknown_unit) AS unknown_unit_rows,
    if(unknown_key_rows = 0, 'OK', 'FAILED') AS verdict
FROM classed GROUP BY file_name
