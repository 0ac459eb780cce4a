-- The comments that came again after the batch that first held them.
SELECT case_id, logged_at, author, body, loaded_at,
    min(loaded_at) OVER (PARTITION BY case_id, logged_at, upper(rtrim(body, ' '))) AS first_loaded_at
FROM case_log WHERE feed = 'comentario'
QUALIFY loaded_at > first_loaded_at
