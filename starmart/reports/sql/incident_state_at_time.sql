SELECT id_novedad, r.id_servicio, ts_local, coalesce(s.id_estado, -1) AS id_estado, s.ts AS ts_estado,
    date_diff('microsecond', s.ts, ts_local) / 6e7 AS minutes_since
FROM (SELECT id_novedad, id_servicio, ts_utc - INTERVAL 5 HOUR AS ts_local FROM placed) r
ASOF LEFT JOIN (
    SELECT id_servicio, ts, max(id_estado) AS id_estado FROM changes WHERE id_estado <> 3 GROUP BY id_servicio, ts
) s ON s.id_servicio = r.id_servicio AND s.ts <= r.ts_local
