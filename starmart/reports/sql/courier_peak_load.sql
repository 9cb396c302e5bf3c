WITH jobs AS (
    SELECT id_servicio, id_mensajero, ts_asignado AS since, ts_entregado AS till FROM services
    WHERE id_mensajero <> -1 AND till > since AND till <= since + INTERVAL 2880 MINUTE
),
company AS (
    SELECT a.id_mensajero, a.since, count(*) FILTER (b.since <= a.since) AS running, count(*) > 1 AS shared
    FROM jobs a JOIN jobs b ON b.id_mensajero = a.id_mensajero AND b.since < a.till AND a.since < b.till
    GROUP BY a.id_servicio, a.id_mensajero, a.since
)
SELECT id_mensajero, count(*) AS jobs, max(running) AS peak_jobs,
    first(since ORDER BY running DESC, since) AS first_peak_at, count(*) FILTER (shared) AS overlapping_jobs
FROM company GROUP BY id_mensajero
