SELECT 'hecho_servicios' AS table_name, id_servicio AS source_id,
    row_number() OVER (ORDER BY id_servicio) AS surrogate_key
FROM services
UNION ALL
SELECT 'hecho_novedades', id_novedad, row_number() OVER (ORDER BY id_servicio, date, id_novedad)
FROM incidents
