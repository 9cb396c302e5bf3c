SELECT row_number() OVER (ORDER BY id_tipo_novedad) AS key_dim_tipo_novedad, *, current_date AS saved
FROM incident_types
