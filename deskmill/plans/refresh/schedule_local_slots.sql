-- Every active slot of the week of 29 June, as scheduled and in Lima.
WITH datasets AS (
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
), placed AS (
    SELECT *, timezone('America/Lima', timezone(iana, DATE '2026-06-28' + weekday + slot_time::TIME)) AS due
    FROM slots WHERE enabled
)
SELECT dataset_id, weekday AS slot_weekday, slot_time, isodow(due)::INT AS local_weekday,
    strftime(due, '%H:%M') AS local_time
FROM placed
