SELECT row_number() OVER (ORDER BY id_servicio) AS key_hecho_servicios, id_servicio, date, hora, id_sede,
    id_mensajero, id_estado, 1::BIGINT AS cantidad_servicios, cantidad_paquetes, tiempo_total_minutos,
    tiempo_fase_asignacion, tiempo_fase_recogida, tiempo_fase_entrega, tiempo_fase_cierre, es_prueba,
    current_date AS saved
FROM services
