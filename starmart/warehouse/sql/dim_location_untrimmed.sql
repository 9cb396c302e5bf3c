SELECT row_number() OVER (ORDER BY id_sede) AS key_dim_ubicacion,
    id_sede, coalesce(nullif(nullif(COLUMNS('^sede_'), ''), ' '), 'NO APLICA'),
    id_cliente, coalesce(nullif(nullif(COLUMNS('^(nombre|nit|sector|tipo)_cliente$'), ''), ' '), 'NO APLICA'),
    id_ciudad, coalesce(nullif(nullif(ciudad, ''), ' '), 'NO APLICA') AS ciudad,
    id_departamento, coalesce(nullif(nullif(departamento, ''), ' '), 'NO APLICA') AS departamento,
    current_date AS saved
FROM raw_locations
