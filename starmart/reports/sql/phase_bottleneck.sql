WITH waits AS (
    SELECT step, phase,
        [tiempo_fase_asignacion, tiempo_fase_recogida, tiempo_fase_entrega, tiempo_fase_cierre][step] AS minutes
    FROM (VALUES (1, 'asignacion'), (2, 'recogida'), (3, 'entrega'), (4, 'cierre')) AS phases(step, phase)
    LEFT JOIN services ON true
)
SELECT phase, count(minutes) AS timed_services, avg(minutes) AS mean_minutes,
    row_number() OVER (ORDER BY avg(minutes) DESC NULLS LAST, step) AS position
FROM waits GROUP BY step, phase
