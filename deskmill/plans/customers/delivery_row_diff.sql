-- The lines that the two newest deliveries hold a different number of times.
SELECT kind, tax_id, segment, phone, account, product, technology, quantity,
    count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count
FROM (SELECT *, dense_rank() OVER (ORDER BY loaded_on DESC) AS age FROM installed_base)
GROUP BY ALL
HAVING old_count <> new_count
