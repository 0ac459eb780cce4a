-- Each promised time, taken apart by its form and put together again.
WITH forms AS (
    SELECT line_no, trim(promised_text, ' ') AS written,
        regexp_extract(written, '^(\d\d?)[-/.](\d\d?)[-/.](\d{4})(?:(?: +|T)(\d\d?):(\d\d)(?::(\d\d(?:\.\d{1,3})?))?'
            || '(?: *([aApP])\.?[ \x{a0}]*[mM]\.?)?)?$', ['d', 'm', 'y', 'h', 'mi', 's', 'half']) AS day_first,
        regexp_extract(written, '^(\d{4})-(\d\d?)-(\d\d?)(?:(?: +|T)(\d\d?):(\d\d)(?::(\d\d(?:\.\d{1,3})?))?)?()$',
            ['y', 'm', 'd', 'h', 'mi', 's', 'half']) AS year_first
    FROM case_extracts
), parts AS (
    SELECT line_no, written, if(day_first.y <> '', day_first, year_first) AS p FROM forms
), clocks AS (
    SELECT *, coalesce(try_cast(p.h AS INT), 0) AS h, coalesce(try_cast(p.mi AS INT), 0) AS mi,
        coalesce(try_cast(p.s AS DECIMAL(5, 3)), 0) AS s,
        CASE WHEN coalesce(p.half, '') = '' THEN h
            WHEN h BETWEEN 1 AND 12 THEN h % 12 + if(lower(p.half) = 'p', 12, 0) END AS h24
    FROM parts
), parsed AS (
    SELECT line_no, written,
        CASE WHEN regexp_full_match(written, '\d{5}(\.\d+)?')
                THEN TIMESTAMP '1899-12-30' + to_seconds(round(written::DECIMAL(25, 20) * 86400)::BIGINT)
            WHEN regexp_full_match(written, '\d\d-[A-Za-z]{3}-\d\d')
                THEN try_strptime(left(written, 7) || '20' || right(written, 2), '%d-%b-%Y')
            WHEN p.y > '0000' AND h24 < 24 AND mi < 60 AND s < 60
                THEN try_cast(p.y || '-' || p.m || '-' || p.d AS DATE)
                    + to_milliseconds((h24 * 3600000 + mi * 60000 + s * 1000)::BIGINT) END AS moment,
        CASE WHEN coalesce(written, '') = '' OR moment::DATE = DATE '1899-12-30' THEN 'EMPTY'
            WHEN moment IS NULL THEN 'INVALID' ELSE 'OK' END AS outcome
    FROM clocks
)
SELECT line_no, if(outcome = 'OK', moment, NULL) AS promised_at, outcome FROM parsed
