-- The kept rows of the last delivery of each kind and month.
SELECT *, loaded_on = max(loaded_on) OVER (PARTITION BY kind) AS is_current
FROM installed_base
QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY kind, date_trunc('month', loaded_on))
    AND period = strftime(loaded_on - INTERVAL 1 MONTH, '%Y%m')
    AND list_max(list_transform(
        [kind, tax_id, segment, phone, account, product, technology, quantity], lambda cell: length(cell))) <= 100
