-- What each feed delivered in each month, and on how many of that month's days it alone was silent.
WITH expected(feed) AS (
    VALUES ('ATENDIDA'), ('ABANDONO'), ('TRANSFER'), ('OUTBOUND'), ('CLEARED'), ('CALLBACK'), ('CROSS_INBOUND')
), landed AS (
    SELECT feed, if(regexp_full_match(period, '\d{6}'), try_cast(period AS INT), NULL) AS month, start_at::DATE AS day,
        month IS NOT NULL AND (feed <> 'ATENDIDA' OR media = 'VOICE' AND interaction_type = 'INBOUND'
            OR media = 'CHAT' AND interaction_type = 'INBOUND_WSP') AS loadable
    FROM traffic
), grid AS (
    SELECT feed, month FROM (FROM expected UNION SELECT feed FROM landed), (SELECT month FROM landed WHERE month >= 0)
    UNION SELECT feed, month FROM landed
), counted AS (
    SELECT g.feed, g.month AS period, count(*) FILTER (l.feed = g.feed) AS delivered_rows,
        count(*) FILTER (l.feed = g.feed AND loadable) AS loadable_rows,
        delivered_rows - loadable_rows AS quarantined_rows,
        if(g.month IS NULL, NULL, count(DISTINCT day) - count(DISTINCT day) FILTER (l.feed = g.feed)) AS silent_days
    FROM grid g JOIN landed l ON l.month IS NOT DISTINCT FROM g.month GROUP BY 1, 2
)
SELECT *, CASE WHEN period IS NULL THEN 'BAD PERIOD' WHEN feed NOT IN (FROM expected) THEN 'UNEXPECTED'
    WHEN loadable_rows = 0 THEN 'MISSING' WHEN silent_days > 0 THEN 'GAPS' ELSE 'OK' END AS status
FROM counted
