SELECT l.id_cliente, nombre_cliente, id_sede, sede_nombre, count(*) AS services,
    (sum(count(*)) OVER (PARTITION BY l.id_cliente))::BIGINT AS client_services,
    row_number() OVER (PARTITION BY l.id_cliente ORDER BY count(*) DESC, id_sede) AS position
FROM services JOIN locations l USING (id_sede)
GROUP BY 1, 2, 3, 4 QUALIFY position <= 3
