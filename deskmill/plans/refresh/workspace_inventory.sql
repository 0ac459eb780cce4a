-- The datasets, reports and runs of each workspace.
WITH runs AS (
    SELECT workspace_id, dataset_id, dataset_name, run.*
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM refresh_extracts)
    WHERE run.run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run.run_id ORDER BY extract_no DESC, place DESC) = 1
), datasets AS (
    SELECT * EXCLUDE (runs) FROM refresh_extracts
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY extract_no DESC) = 1
), outcomes AS (
    SELECT dataset_id, count(*) AS total, count(*) FILTER (status IN ('Failed', 'Cancelled')) AS failed FROM runs
    GROUP BY 1
)
SELECT workspace_id, count(*) AS datasets, count(*) FILTER (schedule.enabled) AS scheduled,
    coalesce(sum(len(reports)), 0)::BIGINT AS reports, coalesce(sum(total), 0)::BIGINT AS runs,
    coalesce(sum(failed), 0)::BIGINT AS failures
FROM datasets LEFT JOIN outcomes USING (dataset_id) GROUP BY workspace_id
