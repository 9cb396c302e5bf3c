SELECT 'servicio' AS source_table, id_servicio AS source_id,
    CASE WHEN date IS NULL THEN 'no_date' WHEN ts_solicitud IS NULL THEN 'bad_time'
        ELSE 'outside_calendar' END AS reason,
    date
FROM requests ANTI JOIN services USING (id_servicio)
UNION ALL
SELECT 'novedad', id_novedad,
    CASE WHEN id_servicio IS NULL THEN 'no_service' WHEN instant IS NULL THEN 'no_date'
        WHEN id_novedad IN (SELECT id_novedad FROM placed WHERE place > 7) THEN 'burst'
        ELSE 'outside_calendar' END,
    ts_utc::DATE
FROM reports ANTI JOIN incidents USING (id_novedad)
