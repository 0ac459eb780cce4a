-- The working days of each retention case, counted day by day.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), workdays AS (
    SELECT range::DATE AS d, row_number() OVER (ORDER BY range) AS n
    FROM range(DATE '2020-12-01', DATE '2035-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND strftime(range, '%m-%d') NOT IN ('01-01', '05-01', '05-21')
), started AS (
    SELECT case_id, opened_at, closed_at::DATE AS closed_on, d AS start_on
    FROM cases ASOF JOIN workdays ON (opened_at + INTERVAL 6 HOUR)::DATE <= d
    WHERE upper(rtrim(reason, ' ')) = 'RETENCIÓN' AND year(opened_at) BETWEEN 2021 AND 2033
        AND (closed_at IS NULL OR year(closed_at) BETWEEN 2021 AND 2033)
), counted AS (
    SELECT case_id, strftime(opened_at, '%Y%m')::INT AS period, start_on,
        if(closed_on IS NULL, NULL,
            greatest((SELECT count(*) FROM workdays WHERE d BETWEEN start_on AND closed_on) - 1, 0))::INT
                AS working_days
    FROM started
)
SELECT *, coalesce(working_days <= 2, false) AS within_2, coalesce(working_days <= 15, false) AS within_15 FROM counted
