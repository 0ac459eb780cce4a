-- Each month's accounts against those of the month before.
WITH delivered AS (
    SELECT DISTINCT kind, product, account, date_trunc('month', loaded_on - INTERVAL 1 MONTH) AS month
    FROM installed_base WHERE period = strftime(loaded_on - INTERVAL 1 MONTH, '%Y%m')
    QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY kind, period) AND account IS NOT NULL
), carried AS (
    SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM delivered
), comparable AS (
    SELECT kind, month FROM delivered INTERSECT SELECT kind, month FROM carried
), fates AS (
    SELECT *, 'kept' AS fate FROM (FROM carried INTERSECT FROM delivered)
    UNION ALL SELECT *, 'gone' FROM (FROM carried EXCEPT FROM delivered)
    UNION ALL SELECT *, 'new' FROM (FROM delivered EXCEPT FROM carried)
)
SELECT strftime(month, '%Y%m')::INT AS period, kind, product, count(*) FILTER (fate <> 'new') AS opening,
    count(*) FILTER (fate = 'gone') AS cancelled, count(*) FILTER (fate = 'new') AS added,
    count(*) FILTER (fate <> 'gone') AS closing, cancelled / nullif(opening, 0) AS cancellation_rate
FROM fates JOIN comparable USING (kind, month) GROUP BY 1, 2, 3
