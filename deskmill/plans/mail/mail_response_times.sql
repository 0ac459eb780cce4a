-- Each incoming mail that is no bounce against all later outgoing mails of its thread.
WITH timed AS (
    SELECT *,
        if(regexp_full_match(utc_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
            timezone('UTC', try_cast(utc_text AS TIMESTAMPTZ)), NULL) AS sent_utc
    FROM mail_log
), messages AS (
    SELECT * FROM timed WHERE mailbox IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY line_no) = 1 AND sent_utc IS NOT NULL
), placed AS (
    SELECT lower(trim(mailbox, ' ')) AS box, lower(nullif(trim(conversation_id, ' '), '')) AS thread, direction,
        sent_utc, lower(strip_accents(replace(subject, chr(160), ' '))) AS topic,
        lower(strip_accents(contact)) AS people,
        coalesce(
            CASE WHEN regexp_full_match(local_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(local_text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(local_text, '\d{5}(\.\d+)?')
                    THEN TIMESTAMP '1899-12-30' + to_seconds(round(local_text::DECIMAL(25, 20) * 86400)::BIGINT) END,
            date_trunc('second', sent_utc - INTERVAL 5 HOUR + INTERVAL 500 MILLISECOND)) AS local_at
    FROM messages
), requests AS (
    SELECT box, local_at, date_diff('microsecond', sent_utc, (
        SELECT min(reply.sent_utc) FROM placed reply
        WHERE reply.direction = 'Salida' AND reply.box = m.box AND reply.thread = m.thread
            AND reply.sent_utc > m.sent_utc
    )) / 60e6 AS wait
    FROM placed m
    WHERE direction = 'Entrada' AND (contains(people, 'cobranzas@pagos.example') OR NOT coalesce(regexp_matches(topic,
        'delivery status notification|notificacion de estado de entrega|no entregable:'
        || '|undelivered mail returned to sender'), false))
)
SELECT year(local_at) * 100 + month(local_at) AS period, box AS mailbox, count(*) AS requests, count(wait) AS answered,
    count(*) FILTER (wait <= 1440) AS within_day, median(wait) AS median_min, quantile_cont(wait, 0.9) AS p90_min
FROM requests GROUP BY ALL
