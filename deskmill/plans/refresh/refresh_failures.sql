-- The failed and cancelled runs with their errors, newest first.
WITH runs AS (
    SELECT workspace_id, dataset_id, dataset_name, run.*
    FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM refresh_extracts)
    WHERE run.run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run.run_id ORDER BY extract_no DESC, place DESC) = 1
), parsed AS (
    SELECT *, if(json_valid(error_json), if(json_type(error_json) = 'OBJECT', error_json, NULL), NULL) AS failure,
        date_diff('microsecond', start_utc, end_utc) AS micros
    FROM runs WHERE status IN ('Failed', 'Cancelled')
)
SELECT dataset_id, run_id, dataset_name, refresh_type, status,
    timezone('America/Lima', timezone('UTC', start_utc)) AS start_local,
    (sign(micros) * ((abs(micros) + 300000) // 600000) * 0.01)::DECIMAL(14, 2) AS duration_min,
    failure ->> 'errorCode' AS error_code,
    if(failure IS NULL, nullif(error_json, ''),
        coalesce(nullif(failure ->> 'errorDescription', ''), failure ->> 'message')) AS error_text
FROM parsed ORDER BY start_local DESC NULLS LAST, dataset_id, run_id
