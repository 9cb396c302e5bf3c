SELECT id_mensajero, nombre, count(*) AS finished, avg(tiempo_total_minutos) AS mean_total_minutes,
    row_number() OVER (ORDER BY count(*) DESC, id_mensajero) AS position
FROM services JOIN couriers USING (id_mensajero)
WHERE id_estado IN (5, 6) GROUP BY id_mensajero, nombre
