SELECT id_tipo_novedad, nombre, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, id_tipo_novedad) AS position
FROM incidents JOIN incident_types USING (id_tipo_novedad) GROUP BY id_tipo_novedad, nombre
