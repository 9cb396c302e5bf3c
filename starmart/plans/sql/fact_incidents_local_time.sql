SELECT id_novedad, ts_local::DATE AS date, hour(ts_local)::INT AS hora, utc_date, utc_hora,
    id_novedad IN (SELECT id_novedad FROM incidents) AS kept_in_utc
FROM (
    SELECT id_novedad, id_servicio, ts_utc - INTERVAL 5 HOUR AS ts_local, date AS utc_date, hora AS utc_hora
    FROM placed
)
WHERE year(ts_local) BETWEEN 2023 AND 2025
QUALIFY row_number() OVER (PARTITION BY id_servicio, ts_local::DATE ORDER BY id_novedad) <= 7
