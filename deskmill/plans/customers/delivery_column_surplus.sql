-- Per column, the values that one of the two newest deliveries has more often than the other.
WITH lines AS (
    SELECT * EXCLUDE (period, loaded_on), dense_rank() OVER (ORDER BY loaded_on DESC) AS age FROM installed_base
), balances AS (
    SELECT column_name, count(*) FILTER (age = 1) - count(*) FILTER (age = 2) AS growth
    FROM lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (age))))
    GROUP BY column_name, cell
)
SELECT column_name, sum(greatest(-growth, 0))::BIGINT AS old_surplus, sum(greatest(growth, 0))::BIGINT AS new_surplus
FROM balances WHERE growth <> 0 GROUP BY column_name
