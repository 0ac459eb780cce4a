-- The first subject group whose rule holds for each mail row.
WITH folded AS (
    SELECT *, lower(strip_accents(replace(subject, chr(160), ' '))) AS topic,
        lower(strip_accents(replace(contact, chr(160), ' '))) AS people
    FROM mail_log
), addressed AS (
    SELECT *, list_transform(string_split(people, ';'), lambda address: trim(address, ' ')) AS addresses FROM folded
)
SELECT line_no,
    CASE WHEN contains(people, 'cobranzas@pagos.example') THEN 'SEGUIMIENTO COBRANZA'
        WHEN regexp_matches(topic, 'delivery status notification|notificacion de estado de entrega|no entregable:'
            || '|undelivered mail returned to sender') THEN 'REBOTE'
        WHEN direction = 'Entrada' AND list_contains(addresses, 'tecnica@mesa.example') THEN 'SEGUIMIENTO TÉCNICA'
        WHEN direction = 'Entrada' AND list_contains(addresses, 'ventas@mesa.example') THEN 'SEGUIMIENTO VENTAS'
        WHEN list_contains(regexp_split_to_array(topic, '[^\pL\pN_]'), 'presentacion') THEN 'PRESENTACIÓN'
        WHEN contains(topic, 'prueba') THEN 'PRUEBA'
        WHEN contains(topic, 'promo') THEN 'PROMO' END AS subject_group
FROM addressed
