WITH cards AS (
    SELECT id_mensajero, id_ciudad_operacion, count(id_servicio) AS services,
        count(*) FILTER (id_estado IN (5, 6)) AS finished, coalesce(sum(cantidad_paquetes), 0)::BIGINT AS packages,
        count(DISTINCT date) AS active_days, avg(tiempo_fase_entrega) AS mean_delivery_minutes,
        (SELECT count(*) FROM incidents i WHERE i.id_mensajero = c.id_mensajero) AS incidents
    FROM raw_couriers c LEFT JOIN services USING (id_mensajero)
    GROUP BY id_mensajero, id_ciudad_operacion
)
SELECT *, 100 * incidents / nullif(services, 0) AS incidents_per_100,
    row_number() OVER (PARTITION BY id_ciudad_operacion ORDER BY finished DESC, id_mensajero) AS city_position
FROM cards
