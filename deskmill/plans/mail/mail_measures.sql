-- Mail measures per local month and mailbox, per month and in total.
WITH timed AS (
    SELECT *,
        if(regexp_full_match(utc_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
            timezone('UTC', try_cast(utc_text AS TIMESTAMPTZ)), NULL) AS sent_utc
    FROM mail_log
), messages AS (
    SELECT * FROM timed WHERE mailbox IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY line_no) = 1 AND sent_utc IS NOT NULL
), folded AS (
    SELECT *, lower(strip_accents(replace(subject, chr(160), ' '))) AS topic,
        lower(strip_accents(replace(contact, chr(160), ' '))) AS people
    FROM messages
), marked AS (
    SELECT strftime(sent_utc - INTERVAL 5 HOUR, '%Y%m')::INT AS period, lower(trim(mailbox, ' ')) AS address,
        direction, agent_name,
        coalesce(regexp_matches(topic, 'delivery status notification|notificacion de estado de entrega|no entregable:'
            || '|undelivered mail returned to sender'), false)
            AND NOT coalesce(contains(people, 'cobranzas@pagos.example'), false) AS bounce
    FROM folded
)
SELECT period, address AS mailbox, count(*) AS messages, count(*) FILTER (direction = 'Entrada') AS inbound,
    count(*) FILTER (direction = 'Salida') AS outbound, count(*) FILTER (bounce) AS bounces,
    count(*) FILTER (direction = 'Entrada' AND NOT bounce) AS real_inbound, bounces / nullif(inbound, 0) AS bounce_rate,
    count(DISTINCT agent_name) AS agents, count(*) / nullif(agents, 0) AS messages_per_agent
FROM marked GROUP BY ROLLUP (period, address) HAVING count(*) > 0
