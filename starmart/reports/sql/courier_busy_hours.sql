WITH jobs AS (
    SELECT id_mensajero, ts_asignado, ts_entregado FROM services
    WHERE id_mensajero <> -1 AND ts_entregado > ts_asignado AND ts_entregado <= ts_asignado + INTERVAL 2880 MINUTE
),
-- The stretches between a courier's starts and ends, with the number of jobs running in each.
stretches AS (
    SELECT id_mensajero, ts AS since, lead(ts) OVER courier AS till, sum(sum(step)) OVER courier AS running
    FROM (SELECT id_mensajero, unnest([ts_asignado, ts_entregado]) AS ts, unnest([1, -1]) AS step FROM jobs)
    GROUP BY id_mensajero, ts WINDOW courier AS (PARTITION BY id_mensajero ORDER BY ts)
),
pieces AS (
    SELECT id_mensajero, running, hour(opens) AS hora,
        date_diff('microsecond', greatest(since, opens), least(till, opens + INTERVAL 1 HOUR)) / 6e7 AS minutes
    FROM (
        SELECT *, unnest(range(date_trunc('hour', since), till, INTERVAL 1 HOUR)) AS opens
        FROM stretches WHERE running > 0
    )
)
SELECT hora, coalesce(sum(running * minutes), 0) AS job_minutes,
    coalesce(sum(minutes), 0) AS busy_minutes, count(DISTINCT id_mensajero) AS couriers
FROM hours LEFT JOIN pieces USING (hora) GROUP BY 1
