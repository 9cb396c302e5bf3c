SELECT id_cliente, year, month, count(*) AS services, count(tiempo_total_minutos) AS timed_services,
    count(*) FILTER (tiempo_total_minutos <= 120) AS on_time, on_time / nullif(timed_services, 0) AS compliance,
    max(tiempo_total_minutos) AS worst_minutes
FROM services GROUP BY id_cliente, year, month
