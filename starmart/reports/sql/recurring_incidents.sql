WITH monthly AS (
    SELECT id_sede, id_tipo_novedad, make_date(year, month, 1) AS first_day, count(*) AS n,
        year * 12 + month - row_number() OVER (PARTITION BY id_sede, id_tipo_novedad ORDER BY year, month) AS run
    FROM incidents WHERE -1 NOT IN (id_sede, id_tipo_novedad) GROUP BY id_sede, id_tipo_novedad, year, month
)
SELECT id_sede, id_tipo_novedad, min(first_day) AS first_month, max(first_day) AS last_month,
    count(*)::INT AS months, sum(n)::BIGINT AS incidents
FROM monthly GROUP BY id_sede, id_tipo_novedad, run HAVING count(*) >= 3
