SELECT id_ciudad, measure, count(*) AS timed_services, quantile_cont(minutes, 0.5) AS p50,
    quantile_cont(minutes, 0.9) AS p90, quantile_cont(minutes, 0.99) AS p99
FROM (
    SELECT id_ciudad, tiempo_fase_asignacion AS asignacion, tiempo_fase_recogida AS recogida,
        tiempo_fase_entrega AS entrega, tiempo_fase_cierre AS cierre, tiempo_total_minutos AS total
    FROM services
) UNPIVOT (minutes FOR measure IN (asignacion, recogida, entrega, cierre, total))
GROUP BY id_ciudad, measure
