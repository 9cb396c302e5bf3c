WITH cells AS (
    SELECT 'servicio' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM servicio)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'estado_servicio', * FROM (SELECT COLUMNS(*)::VARCHAR FROM estado_servicio)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'documento', * FROM (SELECT COLUMNS(*)::VARCHAR FROM documento)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'novedad', * FROM (SELECT COLUMNS(*)::VARCHAR FROM novedad)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'usuario', * FROM (SELECT COLUMNS(*)::VARCHAR FROM usuario)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sede', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sede)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'cliente', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cliente)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'mensajero', * FROM (SELECT COLUMNS(*)::VARCHAR FROM mensajero)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ciudad', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ciudad)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'estado', * FROM (SELECT COLUMNS(*)::VARCHAR FROM estado)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tipo_novedad', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tipo_novedad)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tipo_vehiculo', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tipo_vehiculo)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(c.column_name) AS row_count,
    count(c.column_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    max(length(value)) FILTER (data_type = 'VARCHAR')::INT AS max_length
FROM information_schema.columns LEFT JOIN cells c USING (table_name, column_name)
WHERE table_name IN ('servicio', 'estado_servicio', 'documento', 'novedad', 'usuario', 'sede', 'cliente',
    'mensajero', 'ciudad', 'estado', 'tipo_novedad', 'tipo_vehiculo')
GROUP BY table_name, column_name
