-- Each customer's group, from the transitive closure of shared numbers.
WITH RECURSIVE contacts AS (
    SELECT upper(translate(cells[2], '.- ', '')) AS id, cells
    FROM sheet_rows WHERE sheet = 'contactos' AND row_no > 1 AND regexp_matches(cells[2], '[0-9]')
), listings AS (
    SELECT DISTINCT id, regexp_replace(trim(unnest(cells[5:6]), ' '), '\.0$', '') AS number FROM contacts
), usable AS (
    SELECT * FROM listings WHERE regexp_full_match(number, '\d{9}') QUALIFY count(*) OVER (PARTITION BY number) <= 10
), reached AS (
    SELECT id, id AS other FROM contacts
    UNION
    SELECT r.id, b.id FROM reached r JOIN usable a ON a.id = r.other JOIN usable b ON b.number = a.number
)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
