SELECT id_servicio, tiempo_total_minutos, tiempo_fase_asignacion, tiempo_fase_recogida,
    tiempo_fase_entrega, tiempo_fase_cierre
FROM measured
