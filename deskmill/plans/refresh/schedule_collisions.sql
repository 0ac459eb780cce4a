-- The sets of a workspace's datasets that share a quarter hour, and on which weekdays.
WITH runs AS (
    SELECT workspace_id, dataset_id, dataset_name, run.*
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
    JOIN (VALUES ('UTC', 'UTC'), ('SA Pacific Standard Time', 'America/Bogota'),
        ('Pacific SA Standard Time', 'America/Santiago'), ('Romance Standard Time', 'Europe/Madrid'))
        AS zones(windows_name, iana) ON windows_name = schedule.zone
    WHERE regexp_full_match(slot_time, '([01]\d|2[0-3]):[0-5]\d')
), lengths AS (
    SELECT dataset_id, round(quantile_cont(date_diff('microsecond', start_utc, end_utc), 0.9) / 1e6)::BIGINT AS usual
    FROM runs WHERE refresh_type = 'Scheduled' AND status = 'Completed' GROUP BY ALL
), placed AS (
    SELECT workspace_id, dataset_id, greatest(coalesce(usual, 300), 60) AS seconds,
        timezone('America/Lima', timezone(iana, DATE '2026-06-28' + weekday + slot_time::TIME)) AS due
    FROM slots LEFT JOIN lengths USING (dataset_id) WHERE enabled
), blocks AS (
    SELECT DISTINCT workspace_id, dataset_id, isodow(moment)::INT AS weekday, strftime(moment, '%H:%M') AS block_start
    FROM placed, unnest(range(
        time_bucket(INTERVAL 15 MINUTE, due), due + to_seconds(least(seconds, 604800)), INTERVAL 15 MINUTE))
            AS t(moment)
), shared AS (
    SELECT workspace_id, block_start, weekday,
        string_agg(dataset_id::VARCHAR, ' | ' ORDER BY dataset_id) AS dataset_ids,
        count(*)::INT AS members
    FROM blocks GROUP BY ALL HAVING members > 1
)
SELECT workspace_id, block_start, dataset_ids, members AS datasets, list(weekday ORDER BY weekday) AS weekdays
FROM shared GROUP BY ALL
