SELECT 'hecho_servicios' AS table_name, * FROM (
    SELECT (SELECT count(*) FROM servicio) AS source_rows,
        (SELECT count(*) FROM servicio) - count(*) AS dropped_no_date_or_hour,
        count(*) AS loaded,
        count(asignacion) - count(tiempo_fase_asignacion) AS capped_asignacion,
        count(recogida) - count(tiempo_fase_recogida) AS capped_recogida,
        count(entrega) - count(tiempo_fase_entrega) AS capped_entrega,
        count(cierre) - count(tiempo_fase_cierre) AS capped_cierre,
        count(total) - count(tiempo_total_minutos) AS capped_total
    FROM services
) UNPIVOT (value FOR counter IN (COLUMNS(*)))
UNION ALL
SELECT 'hecho_novedades', * FROM (
    SELECT (SELECT count(*) FROM novedad) AS source_rows,
        (SELECT count(*) FROM novedad) - count(*) AS dropped_null_key,
        count(*) FILTER (place > 7) AS dropped_burst,
        count(*) FILTER (place <= 7 AND year NOT BETWEEN 2023 AND 2025) AS dropped_outside_calendar,
        (SELECT count(*) FROM incidents) AS loaded
    FROM placed
) UNPIVOT (value FOR counter IN (COLUMNS(*)))
