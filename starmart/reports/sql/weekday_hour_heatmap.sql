SELECT id_ciudad, hora,
    count(*) FILTER (isodow(date) = 1) AS monday, count(*) FILTER (isodow(date) = 2) AS tuesday,
    count(*) FILTER (isodow(date) = 3) AS wednesday, count(*) FILTER (isodow(date) = 4) AS thursday,
    count(*) FILTER (isodow(date) = 5) AS friday, count(*) FILTER (isodow(date) = 6) AS saturday,
    count(*) FILTER (isodow(date) = 7) AS sunday
FROM (SELECT id_ciudad, range::INT AS hora FROM (SELECT DISTINCT id_ciudad FROM services), range(24))
LEFT JOIN services USING (id_ciudad, hora)
GROUP BY id_ciudad, hora
