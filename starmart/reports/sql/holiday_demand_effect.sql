WITH sold AS (SELECT id_servicio, date, sector_cliente FROM services JOIN locations USING (id_sede)),
totals AS (
    SELECT sector_cliente,
        CASE WHEN is_holiday THEN 'holiday' WHEN weekend THEN 'weekend' ELSE 'workday' END AS day_kind,
        count(DISTINCT date) AS days, count(id_servicio) AS services,
        count(id_servicio) / count(DISTINCT date) AS per_day
    FROM (SELECT * FROM (SELECT DISTINCT sector_cliente FROM sold), calendar)
    LEFT JOIN sold USING (sector_cliente, date)
    GROUP BY 1, 2
)
SELECT t.*, t.per_day / nullif(w.per_day, 0) AS ratio_to_workday
FROM totals t JOIN totals w ON w.sector_cliente = t.sector_cliente AND w.day_kind = 'workday'
