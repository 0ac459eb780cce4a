-- Runs, failures, overlap and median duration per local hour.
WITH runs AS (
    SELECT workspace_id, dataset_id, dataset_name, run.*
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM refresh_extracts)
    WHERE run.run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run.run_id ORDER BY extract_no DESC, place DESC) = 1
), finished AS (
    SELECT * FROM runs WHERE start_utc <= end_utc
), crowded AS (
    SELECT a.dataset_id, a.run_id, count(*) AS others
    FROM finished a JOIN finished b ON b.start_utc < a.end_utc AND b.end_utc > a.start_utc
    WHERE (a.dataset_id, a.run_id) <> (b.dataset_id, b.run_id) GROUP BY ALL
)
SELECT hour(timezone('America/Lima', timezone('UTC', start_utc)))::INT AS local_hour, count(*) AS runs,
    count(*) FILTER (status IN ('Failed', 'Cancelled')) AS failures, avg(coalesce(others, 0)) AS mean_overlap,
    max(coalesce(others, 0)) AS max_overlap, median(date_diff('microsecond', start_utc, end_utc) / 6e7) AS median_min
FROM finished LEFT JOIN crowded USING (dataset_id, run_id)
GROUP BY local_hour
