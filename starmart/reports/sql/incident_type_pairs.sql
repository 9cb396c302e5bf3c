WITH struck AS (
    SELECT id_servicio, id_tipo_novedad AS kind, count(*) OVER (PARTITION BY id_tipo_novedad) AS n
    FROM incidents WHERE id_tipo_novedad <> -1 GROUP BY id_servicio, id_tipo_novedad
)
SELECT a.kind AS type_a, b.kind AS type_b, count(*) AS services_both, a.n AS services_a, b.n AS services_b,
    count(*) * (SELECT count(DISTINCT id_servicio) FROM struck) / (a.n * b.n) AS lift
FROM struck a JOIN struck b ON a.id_servicio = b.id_servicio AND a.kind < b.kind
GROUP BY a.kind, b.kind, a.n, b.n
