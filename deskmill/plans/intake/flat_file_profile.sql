-- The narrowest type that fits every filled cell of each sheet and position.
WITH cells AS (
    SELECT sheet, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS cell FROM sheet_rows WHERE row_no > 1
), shapes AS (
    SELECT *, nullif(trim(cell, ' '), '') AS bare, regexp_full_match(bare, '-?\d+') AS whole FROM cells
), profiles AS (
    SELECT sheet, position, count(bare) AS filled, (max(length(cell)) FILTER (bare IS NOT NULL))::INT AS max_length,
        CASE filled WHEN 0 THEN 'text'
            WHEN count(try_cast(bare AS INT)) FILTER (whole) THEN 'int'
            WHEN count(try_cast(bare AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(bare, '-?\d+(\.\d+)?')) THEN 'float'
            WHEN count(*) FILTER (lower(bare) IN ('true', 'false')) THEN 'boolean'
            WHEN count(try_cast(bare AS TIMESTAMP))
                FILTER (regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')) THEN 'datetime'
            ELSE 'text' END AS inferred_type
    FROM shapes GROUP BY sheet, position
)
SELECT *,
    CASE WHEN inferred_type <> 'text' THEN NULL WHEN filled = 0 THEN 60 WHEN max_length > 2000 THEN -1
        ELSE max_length + 10 END AS width
FROM profiles
