SELECT count(*) AS services, count(tiempo_total_minutos) AS timed_services,
    avg(tiempo_total_minutos) AS mean_total_minutes
FROM services
