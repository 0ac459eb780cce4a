-- Inflow, outflow, stock and age per day and business line, looking at every case on every day.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), spans AS (
    SELECT if(trim(business_line, ' ') <> '', business_line, '-') AS line, opened_at::DATE AS began,
        coalesce(resolved_at, closed_at)::DATE AS recorded, if(recorded < began, began, recorded) AS finished
    FROM cases WHERE opened_at IS NOT NULL
), days AS (
    SELECT *, moment::DATE AS d, began <= d AND (finished IS NULL OR finished > d) AS is_open
    FROM spans, range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) AS calendar(moment)
)
SELECT d AS report_date, line AS business_line, count(*) FILTER (began = d) AS opened,
    count(*) FILTER (finished = d) AS ended, count(*) FILTER (is_open) AS backlog,
    count(*) FILTER (is_open AND d - began >= 8) AS aged, avg(d - began) FILTER (is_open) AS mean_age_days
FROM days GROUP BY ALL
