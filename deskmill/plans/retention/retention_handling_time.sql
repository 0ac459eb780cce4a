-- The working time between each closed retention case's snapped opening and closing.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), workdays AS (
    SELECT range::DATE AS d, row_number() OVER (ORDER BY range) AS n
    FROM range(DATE '2020-12-01', DATE '2035-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND strftime(range, '%m-%d') NOT IN ('01-01', '05-01', '05-21')
), measured AS (
    SELECT case_id, opened_at, closed_at AS ended_at FROM cases
    WHERE upper(rtrim(reason, ' ')) = 'RETENCIÓN'
        AND year(opened_at) BETWEEN 2021 AND 2033 AND year(ended_at) BETWEEN 2021 AND 2033
), started AS (
    SELECT c.*, if(d = opened_at::DATE AND opened_at::TIME >= '08:30', opened_at, d + TIME '09:00') AS start_at,
        n AS start_n
    FROM measured c ASOF JOIN workdays ON (opened_at + INTERVAL 6 HOUR)::DATE <= d
), pulled_back AS (
    SELECT *,
        CASE WHEN ended_at::TIME >= '18:00' THEN ended_at::DATE + TIME '18:00'
            WHEN ended_at::TIME < '08:30' THEN ended_at::DATE - if(isodow(ended_at) = 1, 3, 1) + TIME '18:00'
            ELSE ended_at END AS pulled
    FROM started
), snapped AS (
    SELECT c.*, if(d = pulled::DATE, pulled, d + TIME '18:00') AS end_at
    FROM pulled_back c ASOF JOIN workdays ON pulled::DATE <= d
), spanned AS (
    SELECT *, date_diff('minute', date_trunc('minute', start_at), date_trunc('minute', end_at)) AS elapsed,
        if(elapsed < 0, 0, elapsed // 1440 + 1)::INT AS days
    FROM snapped
), worked AS (
    SELECT c.*, if(days = 0, 0, n - start_n + 1) AS working,
        greatest(elapsed - 870 * working - 1440 * (days - working) + if(start_at::TIME > end_at::TIME, 0, 870), 0)
            AS minutes
    FROM spanned c ASOF JOIN workdays ON start_at::DATE + days - 1 >= d
)
SELECT case_id, strftime(opened_at, '%Y%m')::INT AS period, minutes, minutes / 60 AS hours, minutes / 1440 AS days
FROM worked
