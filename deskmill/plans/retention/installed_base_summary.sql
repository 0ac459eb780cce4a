-- Lines per month, kind, segment, product and service, with the latest month carried forward.
WITH delivered AS (
    SELECT * FROM installed_base WHERE period = strftime(loaded_on - INTERVAL 1 MONTH, '%Y%m')
    QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY kind, period)
), marks AS (
    SELECT nullif(upper(translate(tax_id, '.- ', '')), '') AS customer_id, arg_max_null(mark, line_no) AS mark
    FROM portfolio_snapshots GROUP BY ALL
), summed AS (
    SELECT period::INT AS period, kind,
        CASE WHEN segment LIKE 'Micro%' THEN 'MICRO' WHEN segment LIKE 'Mediana%' THEN 'MEDIANA'
            WHEN segment LIKE 'Peque%' THEN 'PEQUEÑA' END AS segment,
        CASE WHEN kind <> 'FIJO' THEN product WHEN product = 'BAF' AND technology = 'FIBER' THEN 'FO'
            WHEN product = 'BAF' THEN 'CO' WHEN product IN ('TV', 'MTV') THEN 'TV'
            WHEN product = 'VOZ' THEN 'STB' END AS product,
        if(mark IN (1, 4), 'CARTERIZADOS', 'TRIADAS') AS service,
        sum(CASE WHEN kind <> 'FIJO' THEN 1 WHEN regexp_full_match(quantity, '\d{1,9}') THEN quantity::INT
            ELSE 0 END)::BIGINT AS lines
    FROM delivered LEFT JOIN marks ON customer_id = upper(translate(tax_id, '.- ', ''))
    GROUP BY 1, 2, 3, 4, 5
), base_summary AS (
    SELECT *, false AS carried FROM summed
    UNION ALL
    SELECT * REPLACE (strftime(strptime(period::VARCHAR, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')::INT AS period), true
    FROM summed WHERE period = (SELECT max(period) FROM summed)
)
SELECT * FROM base_summary
