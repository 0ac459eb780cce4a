-- Each distinct tag of each case and time, with the batch and author that first delivered it.
SELECT case_id, logged_at, tag, first(author ORDER BY loaded_at, author NULLS LAST) AS author,
    min(loaded_at) AS first_loaded_at
FROM case_log, unnest(regexp_extract_all(body, '\[[^\[\]]+\]')) AS tags(tag)
WHERE feed = 'comentario' AND case_id IS NOT NULL AND logged_at IS NOT NULL
GROUP BY case_id, logged_at, tag
