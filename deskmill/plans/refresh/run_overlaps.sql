-- Each finished run compared with every other one.
WITH runs AS (
    SELECT workspace_id, dataset_id, dataset_name, run.*
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM refresh_extracts)
    WHERE run.run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run.run_id ORDER BY extract_no DESC, place DESC) = 1
), finished AS (
    SELECT * FROM runs WHERE start_utc <= end_utc
), pairs AS (
    SELECT a.dataset_id, a.run_id, if(b.workspace_id = a.workspace_id, b.dataset_name, NULL) AS neighbour
    FROM finished a JOIN finished b ON b.start_utc < a.end_utc AND b.end_utc > a.start_utc
    WHERE (a.dataset_id, a.run_id) <> (b.dataset_id, b.run_id)
)
SELECT dataset_id, run_id, count(pairs.run_id) AS "overlaps",
    string_agg(DISTINCT neighbour, ' | ' ORDER BY neighbour) AS neighbours
FROM finished LEFT JOIN pairs USING (dataset_id, run_id)
GROUP BY dataset_id, run_id
