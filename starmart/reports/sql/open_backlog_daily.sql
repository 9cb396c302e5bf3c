WITH spans AS (
    SELECT id_ciudad, date AS opened_on,
        greatest(date, coalesce(least(ts_entregado, ts_cerrado)::DATE, DATE 'infinity')) AS finished_on
    FROM services
)
SELECT id_ciudad, date, count(*) FILTER (opened_on = date) AS opened,
    count(*) FILTER (finished_on = date) AS finished,
    count(*) FILTER (opened_on <= date AND finished_on > date) AS backlog
FROM spans, calendar GROUP BY id_ciudad, date
