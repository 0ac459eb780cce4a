-- Runs, failures, delay and durations of every scheduled time since 2 May.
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
), delays AS (
    SELECT r.*, weekday, slot_time, date_trunc('second', timezone(iana, timezone('UTC', start_utc))) AS began,
        (isodow(began) - weekday) * 86400 + date_diff('second', slot_time::TIME, began::TIME) AS straight,
        (straight + 604800 + 302400) % 604800 - 302400 AS delay
    FROM runs r JOIN slots USING (dataset_id) WHERE refresh_type = 'Scheduled'
), matched AS (
    SELECT * FROM delays WHERE delay > -300 AND delay <= 900
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run_id ORDER BY abs(delay), delay DESC) = 1
), times AS (
    SELECT DISTINCT dataset_id, slot_time FROM datasets, unnest(schedule.times) AS listed(slot_time)
    WHERE regexp_full_match(slot_time, '([01]\d|2[0-3]):[0-5]\d')
), by_slot AS (
    SELECT dataset_id, slot_time, count(*) AS total, count(*) FILTER (status IN ('Failed', 'Cancelled')) AS failed,
        median(delay) / 60 AS median_delay,
        list(date_diff('microsecond', start_utc, end_utc) / 6e7) FILTER (status = 'Completed' AND end_utc IS NOT NULL)
            AS of_slot
    FROM matched WHERE start_utc >= DATE '2026-05-02' GROUP BY ALL
), by_dataset AS (
    SELECT dataset_id, list(date_diff('microsecond', start_utc, end_utc) / 6e7) AS of_dataset FROM runs
    WHERE refresh_type = 'Scheduled' AND start_utc >= DATE '2026-05-02' AND status = 'Completed' AND end_utc IS NOT NULL
    GROUP BY ALL
), based AS (
    SELECT *, coalesce(of_slot, of_dataset, [5]) AS minutes
    FROM times LEFT JOIN by_slot USING (dataset_id, slot_time) LEFT JOIN by_dataset USING (dataset_id)
)
SELECT dataset_id, slot_time, coalesce(total, 0) AS runs, coalesce(failed, 0) AS failures,
    100 * failed / total AS failure_pct, median_delay,
    CASE WHEN of_slot IS NOT NULL THEN 'SLOT' WHEN of_dataset IS NOT NULL THEN 'DATASET' ELSE 'DEFAULT' END AS basis,
    list_median(minutes) AS median_min, list_aggregate(minutes, 'quantile_cont', 0.9) AS p90_min,
    list_max(minutes) AS max_min
FROM based
