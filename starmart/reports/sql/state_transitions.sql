WITH steps AS (
    SELECT id_servicio, lag(id_estado) OVER service AS from_state, id_estado AS to_state,
        date_diff('microsecond', lag(ts) OVER service, ts) / 6e7 AS minutes
    FROM (SELECT DISTINCT * FROM changes)
    WINDOW service AS (PARTITION BY id_servicio ORDER BY ts, id_estado)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id_servicio) AS services,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share, avg(minutes) AS mean_minutes,
    max(minutes) AS max_minutes
FROM steps WHERE from_state IS NOT NULL GROUP BY from_state, to_state
