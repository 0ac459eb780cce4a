-- The valid rows of the last batch of each channel and period.
SELECT line_no, channel, period::INT AS period, loaded_on, survey_id,
    if(tax_id IN ('', 'nan', 'None', 'NULL'), NULL, tax_id) AS tax_id,
    if(agent_id IN ('', 'nan', 'None', 'NULL'), NULL, agent_id) AS agent_id, nps,
    if(verbatim IN ('', 'nan', 'None', 'NULL'), NULL, verbatim) AS verbatim
FROM survey_answers a WHERE regexp_full_match(a.period, '\d{4}(0[1-9]|1[0-2])') AND a.period >= '202601'
QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY channel, a.period)
