-- Every extract row converted, with the rules that it breaks.
WITH quantities AS (
    SELECT *, if(trim(quantity, ' ') IN ('', 'nan', 'None', 'NULL'), NULL, trim(quantity, ' ')) AS written,
        if(regexp_full_match(written, '-?\d{1,9}(\.\d{1,9})?'), written::DECIMAL(20, 9), NULL) AS number
    FROM case_extracts
)
SELECT line_no,
    if(abs(number % 1) = 0.5 AND trunc(number) % 2 = 0, trunc(number), round(number))::BIGINT AS qty_even,
    round(number)::BIGINT AS qty_up, trunc(number)::BIGINT AS qty_cut,
    left(regexp_replace(subject, '[^\x00-\x7f\xa0-\xff€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g'), 100) AS subject,
    if(length(customer_name) > 100, NULL, customer_name) AS customer_name,
    list_filter([
        if(case_id IS NULL, 'case_id:null', NULL),
        if(written IS NOT NULL AND number IS NULL, 'quantity:type', NULL),
        if(qty_up NOT BETWEEN -32768 AND 32767, 'quantity:range', NULL),
        if(length(tax_id) > 12, 'tax_id:width', NULL)
    ], lambda broken: broken IS NOT NULL) AS errors
FROM quantities
