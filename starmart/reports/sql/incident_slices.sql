SELECT slice, member_id, member_name, count(*) AS incidents, count(*) FILTER (es_prueba) AS test_incidents
FROM (
    SELECT unnest(['type', 'client', 'courier']) AS slice,
        unnest([id_tipo_novedad, l.id_cliente, id_mensajero]) AS member_id,
        unnest([t.nombre, nombre_cliente, username]) AS member_name, es_prueba
    FROM incidents
    JOIN incident_types t USING (id_tipo_novedad)
    JOIN locations l USING (id_sede)
    JOIN couriers USING (id_mensajero)
)
GROUP BY ALL
