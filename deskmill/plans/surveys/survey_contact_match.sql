-- The contacts from each answer's number in the minute of its event.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), contacts AS (
    SELECT line_no, feed, media, date_trunc('minute', start_at) AS began,
        right(regexp_replace(trim(phone, ' '), '\.0$', ''), 9) AS number
    FROM traffic WHERE regexp_full_match(number, '\d{9}')
)
SELECT survey_id, count(c.line_no) AS matches, min(c.line_no) AS contact_line_no, arg_min(feed, c.line_no) AS feed,
    arg_min_null(media, c.line_no) AS media
FROM answers LEFT JOIN contacts c
    ON number = right(regexp_replace(trim(phone, ' '), '\.0$', ''), 9) AND began = date_trunc('minute', event_at)
GROUP BY survey_id
