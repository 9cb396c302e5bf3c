-- The star schema over the operational tables, with source ids in place of surrogate keys.
WITH
stripped AS (
    SELECT raw, regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM (
        SELECT unnest([nombre, direccion, telefono]) AS raw FROM sede
        UNION SELECT unnest([nombre, nit_cliente, sector, tipo_cliente]) FROM cliente
        UNION SELECT unnest([nombre, departamento]) FROM ciudad
        UNION SELECT unnest([username, telefono]) FROM mensajero
        UNION SELECT unnest([nombre, descripcion]) FROM estado
        UNION SELECT nombre FROM tipo_novedad
        UNION SELECT nombre FROM tipo_vehiculo
    )
),
-- Every text of the source that says something, with its clean form.
cleaned AS (SELECT * FROM stripped WHERE text NOT IN ('', 'nan', 'None', 'NaT')),

years AS (
    SELECT unnest([2023, 2024, 2025]) AS year
    UNION SELECT year(fecha_solicitud) FROM servicio WHERE fecha_solicitud IS NOT NULL
    UNION SELECT year(fecha_novedad AT TIME ZONE 'UTC') FROM novedad WHERE fecha_novedad IS NOT NULL
),
-- Easter by the Meeus/Jones/Butcher formula.
easter AS (
    SELECT year, make_date(year, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS sunday
    FROM (
        SELECT year, year % 19 AS a, year // 100 AS b, year % 100 AS c,
            (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
            (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l
        FROM years
    )
),
holidays AS (
    SELECT make_date(year, m, d) AS date, false AS moved
    FROM years, (VALUES (1, 1), (5, 1), (7, 20), (8, 7), (12, 8), (12, 25)) AS fixed(m, d)
    UNION ALL
    SELECT make_date(year, m, d) + ((8 - isodow(make_date(year, m, d))) % 7)::INT,
        isodow(make_date(year, m, d)) <> 1
    FROM years, (VALUES (1, 6), (3, 19), (6, 29), (8, 15), (10, 12), (11, 1), (11, 11)) AS movable(m, d)
    UNION ALL
    SELECT sunday + unnest([-3, -2, 43, 64, 71]), false FROM easter
),
days AS (
    SELECT date, year(date)::INT AS year, month(date)::INT AS month, isodow(date) > 5 AS weekend,
        date IN (SELECT date FROM holidays) AS is_holiday
    FROM (
        SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE
        FROM years
    ) AS spine(date)
),
calendar AS (SELECT * FROM days WHERE year BETWEEN 2023 AND 2025),
hours AS (
    SELECT range::INT AS hora,
        printf('%s (%02d:00 - %02d:59)',
            ['Medianoche', 'Madrugada', 'Amanecer', 'Mañana temprano', 'Mañana', 'Media mañana', 'Mediodía',
                'Tarde', 'Tarde', 'Atardecer', 'Noche', 'Noche'][hora // 2 + 1],
            hora // 2 * 2, hora // 2 * 2 + 1) AS franja_horaria,
        CASE WHEN hora BETWEEN 5 AND 11 THEN 'AM' WHEN hora BETWEEN 12 AND 18 THEN 'PM' ELSE 'Nocturno' END
            AS periodo_dia
    FROM range(24)
),

raw_locations AS (
    SELECT s.sede_id AS id_sede, s.nombre AS sede_nombre, s.direccion AS sede_direccion,
        s.telefono AS sede_telefono, coalesce(s.cliente_id, -1) AS id_cliente,
        c.nombre AS nombre_cliente, c.nit_cliente, c.sector AS sector_cliente, c.tipo_cliente,
        coalesce(s.ciudad_id, -1) AS id_ciudad, t.nombre AS ciudad,
        coalesce(t.departamento_id, -1) AS id_departamento, t.departamento
    FROM (SELECT * FROM sede UNION ALL BY NAME SELECT -1 AS sede_id) s
    LEFT JOIN cliente c ON c.cliente_id = s.cliente_id
    LEFT JOIN ciudad t ON t.ciudad_id = s.ciudad_id
),
locations AS (
    SELECT * REPLACE (
        coalesce((SELECT text FROM cleaned WHERE raw = l.sede_nombre), 'NO APLICA') AS sede_nombre,
        coalesce((SELECT text FROM cleaned WHERE raw = l.sede_direccion), 'NO APLICA') AS sede_direccion,
        coalesce((SELECT text FROM cleaned WHERE raw = l.sede_telefono), 'NO APLICA') AS sede_telefono,
        coalesce((SELECT text FROM cleaned WHERE raw = l.nombre_cliente), 'NO APLICA') AS nombre_cliente,
        coalesce((SELECT text FROM cleaned WHERE raw = l.nit_cliente), 'NO APLICA') AS nit_cliente,
        coalesce((SELECT text FROM cleaned WHERE raw = l.sector_cliente), 'NO APLICA') AS sector_cliente,
        coalesce((SELECT text FROM cleaned WHERE raw = l.tipo_cliente), 'NO APLICA') AS tipo_cliente,
        coalesce((SELECT text FROM cleaned WHERE raw = l.ciudad), 'NO APLICA') AS ciudad,
        coalesce((SELECT text FROM cleaned WHERE raw = l.departamento), 'NO APLICA') AS departamento
    )
    FROM raw_locations l
),
vehicle_uses AS (
    SELECT s.mensajero_id AS id_mensajero, s.fecha_solicitud AS date, v.nombre AS vehicle
    FROM servicio s JOIN tipo_vehiculo v ON v.id = s.tipo_vehiculo_id
),
main_vehicles AS (
    SELECT id_mensajero, vehicle FROM vehicle_uses GROUP BY id_mensajero, vehicle
    QUALIFY row_number() OVER (PARTITION BY id_mensajero ORDER BY count(*) DESC, vehicle NULLS LAST) = 1
),
raw_couriers AS (
    SELECT m.id AS id_mensajero, m.username, m.first_name, m.last_name, m.telefono,
        coalesce(m.activo, false) AS activo, coalesce(m.ciudad_operacion_id, -1) AS id_ciudad_operacion,
        t.nombre AS ciudad_operacion, v.vehicle AS tipo_vehiculo
    FROM (SELECT * FROM mensajero UNION ALL BY NAME SELECT -1 AS id) m
    LEFT JOIN ciudad t ON t.ciudad_id = m.ciudad_operacion_id
    LEFT JOIN main_vehicles v ON v.id_mensajero = m.id
),
couriers AS (
    SELECT id_mensajero,
        coalesce((SELECT text FROM cleaned WHERE raw = c.username), 'NO APLICA') AS username,
        coalesce((SELECT text FROM cleaned WHERE raw = c.username), 'NO APLICA') AS nombre,
        coalesce((SELECT text FROM cleaned WHERE raw = c.telefono), 'NO APLICA') AS telefono,
        activo, id_ciudad_operacion,
        coalesce((SELECT text FROM cleaned WHERE raw = c.ciudad_operacion), 'NO APLICA') AS ciudad_operacion,
        coalesce((SELECT text FROM cleaned WHERE raw = c.tipo_vehiculo), 'NO APLICA') AS tipo_vehiculo
    FROM raw_couriers c
),
states AS (
    SELECT id AS id_estado,
        coalesce((SELECT text FROM cleaned WHERE raw = e.nombre), 'NO APLICA') AS nombre,
        coalesce((SELECT text FROM cleaned WHERE raw = e.descripcion), 'NO APLICA') AS descripcion
    FROM (SELECT * FROM estado UNION ALL BY NAME SELECT -1 AS id) e
),
incident_types AS (
    SELECT id AS id_tipo_novedad,
        coalesce((SELECT text FROM cleaned WHERE raw = t.nombre), 'NO APLICA') AS nombre
    FROM (SELECT * FROM tipo_novedad UNION ALL BY NAME SELECT -1 AS id) t
),

history AS (
    SELECT servicio_id AS id_servicio, estado_id AS id_estado,
        CASE WHEN regexp_full_match(hora, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN fecha + try_cast(hora AS TIME) END AS ts,
        coalesce(ts IS NOT NULL AND estado_id IN (SELECT id FROM estado), false) AS usable
    FROM estado_servicio
),
changes AS (SELECT id_servicio, id_estado, ts FROM history WHERE usable AND id_servicio IS NOT NULL),
milestones AS (
    SELECT id_servicio,
        min(ts) FILTER (id_estado = 1) AS ts_iniciado,
        min(ts) FILTER (id_estado = 2) AS ts_asignado,
        min(ts) FILTER (id_estado = 4) AS ts_recogido,
        min(ts) FILTER (id_estado = 5) AS ts_entregado,
        min(ts) FILTER (id_estado = 6) AS ts_cerrado,
        last(id_estado ORDER BY ts, id_estado) AS id_estado_actual,
        max(ts) AS ts_actual
    FROM changes GROUP BY id_servicio
),
requests AS (
    SELECT s.id AS id_servicio, s.fecha_solicitud AS date,
        year(s.fecha_solicitud)::INT AS year, month(s.fecha_solicitud)::INT AS month,
        CASE WHEN regexp_full_match(s.hora_solicitud, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN s.fecha_solicitud + try_cast(s.hora_solicitud AS TIME) END AS ts_solicitud,
        hour(ts_solicitud)::INT AS hora,
        u.id AS id_usuario, coalesce(t.sede_id, -1) AS id_sede, coalesce(t.cliente_id, -1) AS id_cliente,
        coalesce(t.ciudad_id, -1) AS id_ciudad, coalesce(m.id, -1) AS id_mensajero,
        coalesce(s.cliente_id, -1) AS billed_client, coalesce(s.es_prueba, false) AS es_prueba
    FROM servicio s
    LEFT JOIN usuario u ON u.id = s.usuario_id
    LEFT JOIN sede t ON t.sede_id = u.sede_id
    LEFT JOIN mensajero m ON m.id = s.mensajero_id
),
signed_gaps AS (
    SELECT *,
        date_diff('microsecond', ts_iniciado, ts_asignado) / 6e7 AS gap_1_2,
        date_diff('microsecond', ts_asignado, ts_recogido) / 6e7 AS gap_2_4,
        date_diff('microsecond', ts_recogido, ts_entregado) / 6e7 AS gap_4_5,
        date_diff('microsecond', ts_entregado, ts_cerrado) / 6e7 AS gap_5_6,
        date_diff('microsecond', coalesce(ts_iniciado, ts_asignado), coalesce(ts_cerrado, ts_entregado))
            / 6e7 AS gap_overall,
        date_diff('microsecond', ts_solicitud, ts_cerrado) / 6e7 AS gap_from_request
    FROM requests LEFT JOIN milestones USING (id_servicio)
),
-- Every service, with its durations before and after the caps.
measured AS (
    SELECT *, coalesce(id_estado_actual, -1) AS id_estado,
        (SELECT count(*) FROM documento WHERE servicio_id = id_servicio) AS cantidad_paquetes,
        CASE WHEN gap_1_2 >= 0 THEN gap_1_2 END AS asignacion,
        CASE WHEN gap_2_4 >= 0 THEN gap_2_4 END AS recogida,
        CASE WHEN gap_4_5 >= 0 THEN gap_4_5 END AS entrega,
        CASE WHEN gap_5_6 >= 0 THEN gap_5_6 END AS cierre,
        CASE WHEN gap_overall >= 0 THEN gap_overall WHEN gap_from_request >= 0 THEN gap_from_request END AS total,
        CASE WHEN total <= 4320 THEN total END AS tiempo_total_minutos,
        CASE WHEN asignacion <= 1440 THEN asignacion END AS tiempo_fase_asignacion,
        CASE WHEN recogida <= 1440 THEN recogida END AS tiempo_fase_recogida,
        CASE WHEN entrega <= 1440 THEN entrega END AS tiempo_fase_entrega,
        CASE WHEN cierre <= 2880 THEN cierre END AS tiempo_fase_cierre
    FROM signed_gaps
),
services AS (SELECT * FROM measured WHERE year BETWEEN 2023 AND 2025 AND ts_solicitud IS NOT NULL),

reports AS (
    SELECT n.id AS id_novedad, n.servicio_id AS id_servicio, n.fecha_novedad AS instant,
        n.fecha_novedad AT TIME ZONE 'UTC' AS ts_utc,
        coalesce(r.id_sede, -1) AS id_sede, coalesce(r.id_cliente, -1) AS id_cliente,
        coalesce(r.id_ciudad, -1) AS id_ciudad, coalesce(m.id, -1) AS id_mensajero,
        coalesce(t.id, -1) AS id_tipo_novedad, coalesce(n.es_prueba, false) AS es_prueba,
        coalesce((SELECT id FROM estado WHERE id = 3), -1) AS id_estado
    FROM novedad n
    LEFT JOIN requests r ON r.id_servicio = n.servicio_id
    LEFT JOIN mensajero m ON m.id = n.mensajero_id
    LEFT JOIN tipo_novedad t ON t.id = n.tipo_novedad_id
),
-- The reports with a service and a time, and their place within that service's day.
placed AS (
    SELECT *, ts_utc::DATE AS date, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month,
        hour(ts_utc)::INT AS hora,
        row_number() OVER (PARTITION BY id_servicio, ts_utc::DATE ORDER BY id_novedad) AS place
    FROM reports WHERE id_servicio IS NOT NULL AND instant IS NOT NULL
),
incidents AS (SELECT * FROM placed WHERE place <= 7 AND year BETWEEN 2023 AND 2025),

facts AS (
    SELECT 'hecho_servicios' AS table_name, id_servicio AS source_id, date, year, month, id_sede,
        id_mensajero, es_prueba
    FROM services
    UNION ALL
    SELECT 'hecho_novedades', id_novedad, date, year, month, id_sede, id_mensajero, es_prueba
    FROM incidents
),
table_totals(table_name, row_count, unknown_rows, packages, total_minutes) AS (
    SELECT 'hecho_servicios', count(*), count(*) FILTER (-1 IN (id_sede, id_mensajero, id_estado)),
        coalesce(sum(cantidad_paquetes), 0)::BIGINT, coalesce(sum(tiempo_total_minutos), 0)
    FROM services
    UNION ALL
    SELECT 'hecho_novedades', count(*),
        count(*) FILTER (-1 IN (id_sede, id_mensajero, id_tipo_novedad, id_estado)), 0, 0
    FROM incidents
    UNION ALL SELECT 'dim_fecha', 1096, 0, 0, 0
    UNION ALL SELECT 'dim_tiempo', 24, 0, 0, 0
    UNION ALL SELECT 'dim_ubicacion', count(*) + 1, 1, 0, 0 FROM sede
    UNION ALL SELECT 'dim_mensajero', count(*) + 1, 1, 0, 0 FROM mensajero
    UNION ALL SELECT 'dim_estado', count(*) + 1, 1, 0, 0 FROM estado
    UNION ALL SELECT 'dim_tipo_novedad', count(*) + 1, 1, 0, 0 FROM tipo_novedad
)
