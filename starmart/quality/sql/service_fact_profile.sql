WITH labels(column_name, rank, text) AS (
    SELECT unnest(['id_servicio', 'date', 'id_sede', 'id_mensajero', 'id_estado', 'es_prueba']),
        unnest([id_servicio, date - DATE '1970-01-01', id_sede, id_mensajero, id_estado, es_prueba::INT]),
        unnest([id_servicio::VARCHAR, date::VARCHAR, id_sede::VARCHAR, id_mensajero::VARCHAR,
            id_estado::VARCHAR, es_prueba::VARCHAR])
    FROM range(1) LEFT JOIN services ON true
),
numbers AS (
    SELECT * FROM (
        SELECT hora::DOUBLE AS hora, sign(id_servicio)::DOUBLE AS cantidad_servicios,
            cantidad_paquetes::DOUBLE AS cantidad_paquetes, COLUMNS('^tiempo_')
        FROM range(1) LEFT JOIN services ON true
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, sum(n)::BIGINT AS non_null, nullif(count(text), 0) AS distinct_values,
    first(text ORDER BY n DESC, rank) AS top, nullif(max(n), 0) AS freq
FROM (SELECT *, count(text) AS n FROM labels GROUP BY ALL) GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS non_null, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM numbers GROUP BY column_name
