WITH links(table_name, column_name, id, found) AS (
    SELECT 'servicio', 'mensajero_id', mensajero_id, mensajero_id IN (SELECT id FROM mensajero) FROM servicio
    UNION ALL SELECT 'servicio', 'cliente_id', cliente_id,
        cliente_id IN (SELECT cliente_id FROM cliente) FROM servicio
    UNION ALL SELECT 'servicio', 'usuario_id', usuario_id,
        usuario_id IN (SELECT id FROM usuario) FROM servicio
    UNION ALL SELECT 'servicio', 'tipo_vehiculo_id', tipo_vehiculo_id,
        tipo_vehiculo_id IN (SELECT id FROM tipo_vehiculo) FROM servicio
    UNION ALL SELECT 'estado_servicio', 'servicio_id', servicio_id,
        servicio_id IN (SELECT id FROM servicio) FROM estado_servicio
    UNION ALL SELECT 'estado_servicio', 'estado_id', estado_id,
        estado_id IN (SELECT id FROM estado) FROM estado_servicio
    UNION ALL SELECT 'documento', 'servicio_id', servicio_id,
        servicio_id IN (SELECT id FROM servicio) FROM documento
    UNION ALL SELECT 'novedad', 'servicio_id', servicio_id,
        servicio_id IN (SELECT id FROM servicio) FROM novedad
    UNION ALL SELECT 'novedad', 'mensajero_id', mensajero_id,
        mensajero_id IN (SELECT id FROM mensajero) FROM novedad
    UNION ALL SELECT 'novedad', 'tipo_novedad_id', tipo_novedad_id,
        tipo_novedad_id IN (SELECT id FROM tipo_novedad) FROM novedad
    UNION ALL SELECT 'usuario', 'sede_id', sede_id, sede_id IN (SELECT sede_id FROM sede) FROM usuario
    UNION ALL SELECT 'sede', 'cliente_id', cliente_id, cliente_id IN (SELECT cliente_id FROM cliente) FROM sede
    UNION ALL SELECT 'sede', 'ciudad_id', ciudad_id, ciudad_id IN (SELECT ciudad_id FROM ciudad) FROM sede
    UNION ALL SELECT 'mensajero', 'ciudad_operacion_id', ciudad_operacion_id,
        ciudad_operacion_id IN (SELECT ciudad_id FROM ciudad) FROM mensajero
)
SELECT table_name, column_name, count(l.column_name) AS row_count,
    count(l.column_name) - count(id) AS null_rows, count(id) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT found) AS orphan_ids
FROM (
    SELECT table_name, unnest(names) AS column_name FROM (
        VALUES ('servicio', ['mensajero_id', 'cliente_id', 'usuario_id', 'tipo_vehiculo_id']),
            ('estado_servicio', ['servicio_id', 'estado_id']), ('documento', ['servicio_id']),
            ('novedad', ['servicio_id', 'mensajero_id', 'tipo_novedad_id']), ('usuario', ['sede_id']),
            ('sede', ['cliente_id', 'ciudad_id']), ('mensajero', ['ciudad_operacion_id'])
    ) AS referring(table_name, names)
)
LEFT JOIN links l USING (table_name, column_name)
GROUP BY table_name, column_name
