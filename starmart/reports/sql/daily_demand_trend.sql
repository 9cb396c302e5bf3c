SELECT id_ciudad, date, count(id_servicio) AS services,
    avg(count(id_servicio)) OVER (PARTITION BY id_ciudad ORDER BY date ROWS 6 PRECEDING) AS mean_7d,
    avg(count(id_servicio)) OVER (PARTITION BY id_ciudad ORDER BY date ROWS 27 PRECEDING) AS mean_28d
FROM (SELECT * FROM (SELECT DISTINCT id_ciudad FROM services), (SELECT date FROM calendar))
LEFT JOIN services USING (id_ciudad, date)
GROUP BY id_ciudad, date
