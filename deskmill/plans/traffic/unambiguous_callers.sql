-- The numbers that occur with exactly one customer id.
WITH calls AS (
    SELECT if(regexp_full_match(phone, '\+?56\d{9}|\d9\d{8}'), right(phone, 9), phone) AS number,
        upper(translate(tax_id, '.- ', '')) AS id
    FROM traffic WHERE trim(phone, ' ') <> '' AND regexp_matches(tax_id, '[0-9]')
)
SELECT number, any_value(id) AS customer_id, count(*) AS sightings FROM calls GROUP BY number
HAVING count(DISTINCT id) = 1
