-- Each dataset's runs and schedule state, straight from all polls.
WITH zones(windows_name, iana) AS (
    VALUES ('UTC', 'UTC'), ('SA Pacific Standard Time', 'America/Bogota'), ('Zona Local', 'America/Lima'),
        ('Pacific SA Standard Time', 'America/Santiago'), ('Romance Standard Time', 'Europe/Madrid')
), runs AS (
    SELECT extract_no, dataset_id, run.*, run.start_utc >= '2026-05-02' AS recent
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM refresh_extracts)
    WHERE run.run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run.run_id ORDER BY extract_no DESC, place DESC) = 1
), datasets AS (
    SELECT * EXCLUDE (runs) FROM refresh_extracts
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY extract_no DESC) = 1
), slots AS (
    SELECT DISTINCT workspace_id, dataset_id, schedule.enabled, iana, weekday, slot_time
    FROM datasets, unnest(schedule.days) AS listed_days(day_name), unnest(schedule.times) AS listed_times(slot_time)
    JOIN (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5), ('Saturday', 6),
        ('Sunday', 7)) AS weekdays(english, weekday) ON english = day_name
    JOIN zones ON windows_name = schedule.zone
    WHERE regexp_full_match(slot_time, '([01]\d|2[0-3]):[0-5]\d')
), delays AS (
    SELECT r.*, weekday, slot_time, date_trunc('second', timezone(iana, timezone('UTC', start_utc))) AS began,
        (isodow(began) - weekday) * 86400 + date_diff('second', slot_time::TIME, began::TIME) AS straight,
        (straight + 604800 + 302400) % 604800 - 302400 AS delay
    FROM runs r JOIN slots USING (dataset_id) WHERE refresh_type = 'Scheduled'
), matched AS (
    SELECT * FROM delays WHERE delay > -300 AND delay <= 900
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run_id ORDER BY abs(delay), delay DESC) = 1
)
SELECT d.dataset_id, count(r.run_id) AS stored_runs, count(*) FILTER (r.recent) AS recent_runs,
    count(*) FILTER (r.recent AND NOT coalesce(list_contains([listed.run_id FOR listed IN e.runs], r.run_id), false))
        AS archived_runs,
    count(*) FILTER (r.recent AND r.status IN ('Failed', 'Cancelled')) AS failures, iana AS zone_id,
    any_value(CASE WHEN d.schedule IS NULL THEN 'NO SCHEDULE' WHEN iana IS NULL THEN 'UNKNOWN ZONE'
        WHEN d.dataset_id NOT IN (SELECT dataset_id FROM slots) THEN 'NO SLOTS'
        WHEN d.schedule.enabled THEN 'ACTIVE' ELSE 'DISABLED' END) AS schedule_state,
    count(*) FILTER (m.recent) AS matched_runs,
    count(*) FILTER (r.recent AND r.refresh_type = 'Scheduled' AND m.run_id IS NULL) AS unmatched_runs
FROM datasets d
JOIN refresh_extracts e ON e.extract_no = d.extract_no
LEFT JOIN zones ON windows_name = d.schedule.zone
LEFT JOIN runs r ON r.dataset_id = d.dataset_id
LEFT JOIN matched m ON m.dataset_id = r.dataset_id AND m.run_id = r.run_id
GROUP BY d.dataset_id, iana
