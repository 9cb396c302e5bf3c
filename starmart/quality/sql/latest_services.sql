SELECT row_number() OVER (ORDER BY ts_solicitud DESC, id_servicio DESC) AS position, id_servicio,
    ts_solicitud, id_estado
FROM services QUALIFY position <= 100
