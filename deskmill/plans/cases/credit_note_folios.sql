-- The credit-note numbers after the folio label of each description.
WITH cases AS (
    SELECT * FROM case_extracts WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY line_no DESC) = 1
), listings AS (
    SELECT case_id,
        replace(translate(description, ';' || chr(160) || '-?:' || chr(9), ', '), '][', '],[') AS plain,
        list_filter(string_split(regexp_extract(plain, '(?i)FOLIO[ _]NC([^\r\n]*)', 1), ' '),
            lambda word: regexp_matches(word, '[_\[]')) AS words,
        list_filter(flatten(list_transform(words, lambda word: string_split(translate(word, '[]', ''), ','))),
            lambda piece: piece <> '' AND piece NOT ILIKE '%FOLIO%') AS folios
    FROM cases
)
SELECT case_id, generate_subscripts(folios, 1)::INT AS folio_no, unnest(folios) AS folio FROM listings
