WITH monthly AS (
    SELECT id_mensajero, date_trunc('month', date)::DATE AS valid_from,
        coalesce(text, 'NO APLICA') AS tipo_vehiculo
    FROM vehicle_uses LEFT JOIN cleaned ON raw = vehicle
    WHERE date IS NOT NULL AND id_mensajero IN (SELECT id FROM mensajero)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY id_mensajero, valid_from ORDER BY count(*) DESC, tipo_vehiculo) = 1
),
starts AS (
    SELECT * FROM monthly
    QUALIFY lag(tipo_vehiculo) OVER (PARTITION BY id_mensajero ORDER BY valid_from) IS DISTINCT FROM tipo_vehiculo
)
SELECT id_mensajero, (row_number() OVER courier)::INT AS version, tipo_vehiculo, valid_from,
    lead(valid_from) OVER courier AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW courier AS (PARTITION BY id_mensajero ORDER BY valid_from)
