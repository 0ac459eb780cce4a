-- Every version of every customer, walking their snapshots one at a time.
WITH RECURSIVE snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) - 1 AS last_day
    FROM (SELECT DISTINCT snapshot_date FROM portfolio_snapshots)
), listed AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id, *
    FROM portfolio_snapshots JOIN snapshots USING (snapshot_date) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, n ORDER BY line_no DESC) = 1
), sightings AS (
    SELECT customer_id, n, snapshot_date, last_day, premium,
        [segment, sub_segment, owner_seat, owner_name, supervisor_name] AS traits,
        row_number() OVER (PARTITION BY customer_id ORDER BY n) AS step
    FROM listed
), walk AS (
    SELECT customer_id, step, n, snapshot_date AS valid_from, last_day, 'NUEVO' AS opened_as, traits, premium
    FROM sightings WHERE step = 1
    UNION ALL
    SELECT s.customer_id, s.step, s.n, if(why IS NULL, w.valid_from, s.snapshot_date), s.last_day,
        coalesce(why, w.opened_as), if(why IS NULL, w.traits, s.traits), s.premium
    FROM walk w JOIN sightings s ON s.customer_id = w.customer_id AND s.step = w.step + 1,
    LATERAL (
        SELECT CASE WHEN s.n > w.n + 1 THEN 'REINGRESO'
            WHEN upper(rtrim(w.premium, ' ')) <> upper(rtrim(s.premium, ' ')) OR list_bool_or(list_transform(
                range(1, 6), lambda i: upper(rtrim(w.traits[i], ' ')) <> upper(rtrim(s.traits[i], ' '))))
            THEN 'MODIFICADO' END AS why
    )
)
SELECT customer_id, valid_from, last_day AS valid_to, opened_as, traits[1] AS segment, traits[2] AS sub_segment,
    traits[3] AS owner_seat, traits[4] AS owner_name, traits[5] AS supervisor_name, premium
FROM walk
QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY step DESC) = 1
