SELECT id_sede, year, month, count(*) FILTER (table_name = 'hecho_servicios') AS services,
    count(*) FILTER (table_name = 'hecho_novedades') AS incidents,
    100 * incidents / nullif(services, 0) AS incidents_per_100
FROM facts GROUP BY id_sede, year, month
