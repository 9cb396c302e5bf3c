SELECT row_number() OVER (ORDER BY id_sede) AS key_dim_ubicacion, *, current_date AS saved FROM locations
