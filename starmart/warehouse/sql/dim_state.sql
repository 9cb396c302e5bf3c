SELECT row_number() OVER (ORDER BY id_estado) AS key_dim_estado, *, current_date AS saved FROM states
