WITH monthly AS (
    SELECT id_ciudad, year, month, count(id_servicio) AS services
    FROM (SELECT * FROM (SELECT DISTINCT id_ciudad FROM services), (SELECT DISTINCT year, month FROM calendar))
    LEFT JOIN services USING (id_ciudad, year, month)
    GROUP BY ALL
)
SELECT *, lag(services, 12) OVER (PARTITION BY id_ciudad ORDER BY year, month) AS previous_year,
    services / nullif(previous_year, 0) AS ratio,
    (sum(services) OVER (PARTITION BY id_ciudad, year ORDER BY month))::BIGINT AS year_to_date
FROM monthly
