-- The comments and mails of known cases that no earlier batch holds.
WITH messages AS (
    SELECT feed, case_id, logged_at, trim(regexp_replace(author, '[\t\r\n]', ' ', 'g'), ' ') AS author,
        regexp_replace(if(feed = 'comentario', replace(body, '[[', '['), body), '[\t\r\n]', ' ', 'g') AS body, loaded_at
    FROM case_log WHERE feed IN ('comentario', 'correo') AND case_id IN (SELECT case_id FROM case_extracts)
)
SELECT * FROM messages m
WHERE NOT EXISTS (
    FROM messages e
    WHERE e.loaded_at < m.loaded_at AND e.feed = m.feed AND e.case_id = m.case_id AND e.logged_at = m.logged_at
        AND (m.feed = 'correo' OR upper(rtrim(e.body, ' ')) = upper(rtrim(m.body, ' ')))
)
