-- Each entry of each case's note log with its time and user.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), entries AS (
    SELECT case_id, opened_at, unnest(pieces) AS note, generate_subscripts(pieces, 1)::INT AS note_no
    FROM (SELECT *, list_filter(string_split(notes, '*'), lambda piece: trim(piece, ' ') <> '') AS pieces FROM cases)
)
SELECT case_id, note_no, strftime(opened_at, '%Y%m')::INT AS period, note,
    try_strptime(regexp_extract(note, '(\d\d-\d\d-\d{4} \d\d:\d\d:\d\d [AP]M) usr_', 1), '%d-%m-%Y %I:%M:%S %p')
        AS noted_at,
    nullif(regexp_extract(note, 'usr_[a-z]{5,6}'), '') AS user_name
FROM entries
