SELECT row_number() OVER (ORDER BY id_mensajero) AS key_dim_mensajero, *, current_date AS saved FROM couriers
