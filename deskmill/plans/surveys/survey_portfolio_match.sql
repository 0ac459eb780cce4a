-- Each answer's best portfolio row of its month, by id before name.
WITH answers AS (
    SELECT * FROM survey_answers WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY line_no DESC) = 1
), offers AS (
    SELECT survey_id, 'ID' AS matched_by, p.*
    FROM answers a JOIN portfolio_snapshots p ON strftime(snapshot_date, '%Y%m') = strftime(event_at, '%Y%m')
        AND upper(translate(p.tax_id, '.- ', '')) = upper(translate(a.tax_id, '.- ', ''))
    WHERE regexp_matches(a.tax_id, '[0-9]')
    UNION ALL
    SELECT survey_id, 'NAME', p.*
    FROM answers a JOIN portfolio_snapshots p ON strftime(snapshot_date, '%Y%m') = strftime(event_at, '%Y%m')
        AND upper(trim(p.customer_name, ' ')) = upper(trim(a.customer_name, ' '))
    WHERE trim(a.customer_name, ' ') <> ''
)
SELECT survey_id, matched_by, o.line_no AS portfolio_line_no, owner_name, supervisor_name
FROM answers LEFT JOIN offers o USING (survey_id)
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY matched_by, snapshot_date DESC, o.line_no DESC) = 1
