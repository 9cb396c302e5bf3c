SELECT row_number() OVER (ORDER BY id_mensajero) AS key_dim_mensajero, id_mensajero,
    coalesce(nullif(nullif(username, ''), ' '), 'NO APLICA') AS username,
    coalesce(nullif(nullif(display_name, ''), ' '), 'NO APLICA') AS nombre,
    coalesce(nullif(nullif(telefono, ''), ' '), 'NO APLICA') AS telefono,
    activo, id_ciudad_operacion,
    coalesce(nullif(nullif(ciudad_operacion, ''), ' '), 'NO APLICA') AS ciudad_operacion,
    coalesce(nullif(nullif(tipo_vehiculo, ''), ' '), 'NO APLICA') AS tipo_vehiculo,
    current_date AS saved
FROM (
    SELECT *, coalesce(nullif(trim(concat(first_name, ' ', last_name), ' '), ''), username) AS display_name
    FROM raw_couriers
)
