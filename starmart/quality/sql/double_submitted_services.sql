SELECT id AS id_servicio, lag(id) OVER same_order AS repeats_service, usuario_id AS id_usuario, ts_solicitud,
    date_diff('microsecond', lag(ts_solicitud) OVER same_order, ts_solicitud) / 6e7 AS minutes_after
FROM servicio JOIN services ON id_servicio = id
WHERE usuario_id IS NOT NULL
WINDOW same_order AS (PARTITION BY usuario_id, cliente_id, mensajero_id, tipo_vehiculo_id ORDER BY ts_solicitud, id)
QUALIFY minutes_after <= 15
