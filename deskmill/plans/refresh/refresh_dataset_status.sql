-- Every dataset with its reports, latest run and latest success, failing ones first.
WITH runs AS (
    SELECT workspace_id, dataset_id, dataset_name, run.*
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM refresh_extracts)
    WHERE run.run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run.run_id ORDER BY extract_no DESC, place DESC) = 1
), datasets AS (
    SELECT * EXCLUDE (runs) FROM refresh_extracts
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY extract_no DESC) = 1
), outcomes AS (
    SELECT dataset_id, last(status ORDER BY start_utc NULLS FIRST, run_id) AS last_status,
        max(start_utc) AS last_start_utc,
        last(end_utc ORDER BY start_utc NULLS FIRST, run_id) FILTER (status = 'Completed') AS last_ok_utc
    FROM runs GROUP BY dataset_id
)
SELECT dataset_id, dataset_name, coalesce(len(reports), 0)::INT AS report_count,
    nullif(array_to_string(list_sort(list_distinct(list_filter(reports, lambda name: name <> ''))), '; '), '')
        AS report_names,
    last_status, last_start_utc, last_ok_utc,
    row_number() OVER (
        ORDER BY coalesce(last_status IN ('Failed', 'Cancelled'), false) DESC, last_start_utc DESC NULLS LAST,
            dataset_id
    ) AS position
FROM datasets LEFT JOIN outcomes USING (dataset_id)
