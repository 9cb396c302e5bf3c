SELECT year, year NOT BETWEEN 2023 AND 2025 AS added, count(*) AS days,
    count(*) FILTER (is_holiday) AS holiday_dates,
    (SELECT count(ts_solicitud) FROM requests r WHERE r.year = d.year) AS services,
    (SELECT count(*) FROM placed p WHERE p.year = d.year AND place <= 7) AS incidents
FROM days d GROUP BY year
