WITH RECURSIVE
fact AS (SELECT count(*) AS services, arg_max(date, id_servicio) AS last_fact_date FROM services),
schedule(run, load_date, forced) AS (
    VALUES (1, DATE '2025-06-30', false), (2, DATE '2026-01-15', false),
        (3, DATE '2026-01-16', false), (4, DATE '2026-01-17', true)
),
runs(run, rebuilt, last_saved) AS (
    SELECT 0, false, NULL::DATE
    UNION ALL
    SELECT s.run, forced OR coalesce(last_fact_date > last_saved, true) AS due,
        CASE WHEN services = 0 THEN NULL WHEN due THEN load_date ELSE last_saved END
    FROM runs r JOIN schedule s ON s.run = r.run + 1, fact
)
SELECT run, rebuilt, services, last_saved, last_fact_date FROM runs, fact WHERE run > 0
