WITH observed AS (
    SELECT * FROM (SELECT asignacion, recogida, entrega, cierre, total FROM measured)
        UNPIVOT (value FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'incidents_per_service_day', count(*) FROM placed GROUP BY id_servicio, date
)
SELECT measure, cap, count(value) AS observations, count(*) FILTER (value > cap) AS above_cap,
    list(value ORDER BY value)[(99 * count(value) + 99) // 100] AS p99, max(value) AS maximum
FROM (
    VALUES ('asignacion', 1440), ('recogida', 1440), ('entrega', 1440), ('cierre', 2880), ('total', 4320),
        ('incidents_per_service_day', 7)
) AS caps(measure, cap)
LEFT JOIN observed USING (measure)
GROUP BY measure, cap
