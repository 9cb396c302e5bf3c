WITH timed AS (SELECT id_servicio, tiempo_total_minutos AS minutes FROM services WHERE minutes IS NOT NULL),
baseline AS (SELECT avg(minutes) AS baseline_minutes FROM timed ANTI JOIN incidents USING (id_servicio))
SELECT id_tipo_novedad, count(*) AS services, avg(minutes) AS mean_minutes, baseline_minutes,
    avg(minutes) / nullif(baseline_minutes, 0) AS ratio
FROM timed JOIN (SELECT DISTINCT id_servicio, id_tipo_novedad FROM incidents) USING (id_servicio), baseline
GROUP BY id_tipo_novedad, baseline_minutes
