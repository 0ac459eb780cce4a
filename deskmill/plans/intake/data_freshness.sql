-- Each source's newest record before three days, against the time required.
WITH records AS (
    SELECT 'traffic' AS dataset, feed AS source, start_at AS moment FROM traffic
    UNION ALL
    SELECT 'surveys', channel, answered_at FROM survey_answers
)
SELECT dataset, source, as_of, max(moment) FILTER (moment < as_of) AS latest_at,
    as_of - if(dataset = 'surveys' AND isodow(as_of) = 1, 3, 1) + TIME '17:00' AS required_at,
    coalesce(latest_at >= required_at, false) AS fresh
FROM records, unnest([DATE '2026-07-01', DATE '2026-07-02', DATE '2026-06-29']) AS days(as_of)
GROUP BY dataset, source, as_of
