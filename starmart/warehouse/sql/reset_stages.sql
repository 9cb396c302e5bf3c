SELECT stage, table_name, CASE WHEN stage IN ('loaded', 'recreated') THEN row_count ELSE 0 END AS row_count,
    'key_' || table_name AS first_column, 'saved' AS last_column, column_count
FROM (VALUES ('created'), ('loaded'), ('recreated'), ('reset')) AS stages(stage), table_totals
JOIN (
    VALUES ('dim_fecha', 16), ('dim_tiempo', 5), ('dim_ubicacion', 15), ('dim_mensajero', 10),
        ('dim_estado', 5), ('dim_tipo_novedad', 4), ('hecho_servicios', 16), ('hecho_novedades', 11)
) AS widths(table_name, column_count) USING (table_name)
