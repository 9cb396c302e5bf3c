SELECT s.id_cliente, nombre_cliente, year, month, count(*) AS services
FROM services s JOIN locations USING (id_sede) GROUP BY ALL
