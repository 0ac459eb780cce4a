-- Contacts, talk time and mean wait per day, half hour and feed.
SELECT start_at::DATE AS contact_date,
    if(minute(start_at) <= 30, strftime(start_at, '%H:00:00 - %H:30:00'),
        strftime(start_at, '%H:30:00 - ') || strftime(start_at + INTERVAL 1 HOUR, '%H:00:00')) AS half_hour,
    feed,
    CASE WHEN strftime(start_at, '%m-%d') IN ('01-01', '05-01', '05-21') THEN 'Horario Inhábil'
        WHEN isodow(start_at) > 5 THEN 'Fin de semana'
        WHEN hour(start_at) BETWEEN 9 AND 17 THEN 'Horario Hábil' ELSE 'Horario Inhábil' END AS band,
    count(*) AS contacts, sum(t_talk)::BIGINT AS talk_seconds, avg(t_queue) AS mean_queue
FROM traffic WHERE start_at IS NOT NULL
GROUP BY ALL
