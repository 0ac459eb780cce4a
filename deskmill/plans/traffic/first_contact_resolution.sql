-- Each measured contact with its caller's next one and a flag per horizon.
WITH contacts AS (
    SELECT line_no, agent_start_at,
        CASE WHEN media = 'VOICE' AND interaction_type = 'INBOUND' THEN 'LLAMADAS'
            WHEN media = 'CHAT' AND interaction_type = 'INBOUND_WSP' THEN 'WHATSAPP' END AS channel,
        CASE WHEN pcrc ILIKE 'TRIADA%' THEN 'TRIADAS' WHEN pcrc ILIKE 'PYMES CAR%' THEN 'CARTERIZADOS'
            WHEN pcrc ILIKE 'PLAT USUA%' AND channel = 'LLAMADAS' THEN 'USUARIOS' END AS service,
        upper(rtrim(if(regexp_full_match(phone, '\+?56\d{9}|\d9\d{8}'), right(phone, 9), phone), ' ')) AS caller
    FROM traffic
    WHERE feed = 'ATENDIDA' AND agent_start_at IS NOT NULL AND channel IS NOT NULL AND service IS NOT NULL
), linked AS (
    SELECT *,
        lead(agent_start_at) OVER (PARTITION BY caller, channel, service ORDER BY agent_start_at, line_no) AS next_at,
        date_diff('second', date_trunc('second', agent_start_at), date_trunc('second', next_at)) AS gap,
        [1800, 3600, 7200, 10800, 14400, 21600, 28800, 36000, 43200, 86400, 172800, 259200, 604800, 1296000] AS horizons
    FROM contacts
)
SELECT line_no, channel, service, agent_start_at, next_at,
    list_transform(horizons, lambda h: if(gap <= h, 0, 1)) AS flags,
    list_filter(horizons, lambda h: gap <= h)[1] AS broken_seconds
FROM linked
