WITH members(table_name, id, texts) AS (
    SELECT 'dim_fecha', 0, CASE WHEN is_holiday THEN [] ELSE ['NO APLICA'] END FROM calendar
    UNION ALL SELECT 'dim_tiempo', 0, [] FROM range(24)
    UNION ALL SELECT 'dim_ubicacion', id_sede, [sede_nombre, sede_direccion, sede_telefono, nombre_cliente,
        nit_cliente, sector_cliente, tipo_cliente, ciudad, departamento] FROM locations
    UNION ALL SELECT 'dim_mensajero', id_mensajero,
        [username, nombre, telefono, ciudad_operacion, tipo_vehiculo] FROM couriers
    UNION ALL SELECT 'dim_estado', id_estado, [nombre, descripcion] FROM states
    UNION ALL SELECT 'dim_tipo_novedad', id_tipo_novedad, [nombre] FROM incident_types
)
SELECT table_name, count(*) AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (id = -1) AS unknown_members,
    sum(len([text FOR text IN texts IF text = 'NO APLICA']))::BIGINT AS placeholder_cells
FROM members GROUP BY table_name
