-- Each message once, with its UTC and local time.
WITH timed AS (
    SELECT *,
        if(regexp_full_match(utc_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
            timezone('UTC', try_cast(utc_text AS TIMESTAMPTZ)), NULL) AS sent_utc
    FROM mail_log
), messages AS (
    SELECT * FROM timed WHERE mailbox IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY line_no) = 1 AND sent_utc IS NOT NULL
)
SELECT line_no, file_name, mailbox, message_id, sent_utc,
    coalesce(
        CASE WHEN regexp_full_match(local_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(local_text, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(local_text, '\d{5}(\.\d+)?')
                THEN TIMESTAMP '1899-12-30' + to_seconds(round(local_text::DECIMAL(25, 20) * 86400)::BIGINT) END,
        date_trunc('second', sent_utc - INTERVAL 5 HOUR + INTERVAL 500 MILLISECOND)) AS local_at
FROM messages
