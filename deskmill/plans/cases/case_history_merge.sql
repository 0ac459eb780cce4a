-- The field changes of known cases that no earlier batch holds.
WITH changes AS (
    SELECT case_id, logged_at, nullif(trim(author, ' '), '') AS author, nullif(trim(field_name, ' '), '') AS field_name,
        nullif(trim(old_value, ' '), '') AS old_value, nullif(trim(new_value, ' '), '') AS new_value, loaded_at
    FROM case_log WHERE feed = 'historial' AND case_id IN (SELECT case_id FROM case_extracts)
)
SELECT * FROM changes c
WHERE NOT EXISTS (
    FROM changes e
    WHERE e.loaded_at < c.loaded_at AND e.case_id = c.case_id AND e.logged_at = c.logged_at
        AND upper(e.field_name) = upper(c.field_name) AND upper(e.old_value) IS NOT DISTINCT FROM upper(c.old_value)
        AND upper(e.new_value) IS NOT DISTINCT FROM upper(c.new_value)
)
