SELECT slice, member, count(*) AS services, sum(cantidad_paquetes)::BIGINT AS packages
FROM (
    SELECT cantidad_paquetes, 'all' AS total, s.year::VARCHAR AS year, s.year || '-Q' || quarter(date) AS quarter,
        is_holiday::VARCHAR AS holiday, id_departamento::VARCHAR AS department, s.id_ciudad::VARCHAR AS city,
        id_estado::VARCHAR AS state, es_prueba::VARCHAR AS test
    FROM services s JOIN calendar USING (date) JOIN raw_locations USING (id_sede)
) UNPIVOT (member FOR slice IN (total, year, quarter, holiday, department, city, state, test))
GROUP BY slice, member
