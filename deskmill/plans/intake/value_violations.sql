-- The number and the first lines of the traffic rows that break each rule.
WITH flags AS (
    SELECT line_no, NOT regexp_full_match(period, '\d{6}') AS period_type, period IS NULL AS period_null,
        start_at IS NULL AS start_at_null, media NOT IN ('VOICE', 'CHAT') AS media_allowed,
        t_talk NOT BETWEEN 0 AND 32767 AS t_talk_range, length(rtrim(phone, ' ')) > 12 AS phone_width,
        length(rtrim(login_id, ' ')) > 15 AS login_id_width,
        length(rtrim(business_result, ' ')) > 250 AS business_result_width
    FROM traffic
    UNION ALL BY NAME
    SELECT NULL AS line_no
)
SELECT rule, count(*) FILTER (broken) AS violations,
    coalesce((list(line_no ORDER BY line_no) FILTER (broken))[1:5], []) AS sample_lines
FROM flags UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (line_no))))
GROUP BY rule
