SELECT row_number() OVER (ORDER BY id_servicio, date, id_novedad) AS key_hecho_novedades, id_novedad, date,
    hora, id_sede, id_mensajero, id_tipo_novedad, id_estado, 1::BIGINT AS cantidad_novedades, es_prueba,
    current_date AS saved
FROM incidents
