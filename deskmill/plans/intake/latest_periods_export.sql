-- The rows of the two latest periods, with empty text as null.
SELECT line_no, period, nullif(feed, '') AS feed, nullif(conn_id, '') AS conn_id, agent_start_at,
    nullif(phone, '') AS phone, t_talk, nullif(business_result, '') AS business_result
FROM traffic WHERE regexp_full_match(period, '\d{6}')
QUALIFY dense_rank() OVER (ORDER BY period DESC) <= 2
