-- Each case's business start and four standard deadlines.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), workdays AS (
    SELECT range::DATE AS d, row_number() OVER (ORDER BY range) AS n
    FROM range(DATE '2020-12-01', DATE '2035-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND strftime(range, '%m-%d') NOT IN ('01-01', '05-01', '05-21')
), measured AS (
    SELECT case_id, opened_at FROM cases WHERE year(opened_at) BETWEEN 2021 AND 2033
), started AS (
    SELECT c.*, if(d = opened_at::DATE AND opened_at::TIME >= '08:30', opened_at, d + TIME '09:00') AS start_at,
        n AS start_n
    FROM measured c ASOF JOIN workdays ON (opened_at + INTERVAL 6 HOUR)::DATE <= d
), asked AS (
    SELECT *, unnest([2, 9, 45, 48]) AS hours FROM started
), budgets AS (
    SELECT *, floor(hours * 60)::INT AS budget, 1080 - hour(start_at) * 60 - minute(start_at) AS left_today,
        (budget > left_today)::INT AS spill, budget - spill * left_today AS remaining,
        start_at + to_hours(floor(hours)::INT) AS by_clock
    FROM asked
), deadlines AS (
    SELECT b.*,
        if(spill = 0 AND goal.d - start_at::DATE = remaining // 540, goal.d + start_at::TIME, goal.d + TIME '09:00')
            + to_minutes(remaining % 540) AS working_due,
        if(w.d = by_clock::DATE AND by_clock::TIME >= '08:30', by_clock, w.d + TIME '09:00') AS calendar_due
    FROM budgets b
    LEFT JOIN workdays goal ON goal.n = start_n + spill + remaining // 540
    ASOF LEFT JOIN workdays w ON (by_clock + INTERVAL 6 HOUR)::DATE <= w.d
)
SELECT case_id, start_at, max(working_due) FILTER (hours = 2) AS working_2,
    max(working_due) FILTER (hours = 9) AS working_9, max(working_due) FILTER (hours = 45) AS working_45,
    max(calendar_due) FILTER (hours = 48) AS calendar_48
FROM deadlines GROUP BY ALL
