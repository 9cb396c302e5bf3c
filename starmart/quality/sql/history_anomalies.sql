WITH stages AS (
    SELECT id_servicio, list_position([1, 2, 4, 5, 6], id_estado) AS step, min(ts) AS ts
    FROM changes WHERE id_estado IN (1, 2, 4, 5, 6) GROUP BY ALL
),
findings AS (
    SELECT id_servicio, count(*) AS history_rows, count(*) FILTER (NOT usable) AS unusable_rows,
        count(*) FILTER (usable) - count(DISTINCT (id_estado, ts)) FILTER (usable) AS repeated_rows,
        (SELECT coalesce(max(step), 0) - count(*) FROM stages s WHERE s.id_servicio = h.id_servicio)::INT
            AS skipped_stages,
        id_servicio IN (
            SELECT id_servicio FROM stages a JOIN stages b USING (id_servicio)
            WHERE a.step < b.step AND b.ts < a.ts
        ) AS out_of_order
    FROM history h WHERE id_servicio IS NOT NULL GROUP BY id_servicio
)
SELECT * FROM findings WHERE unusable_rows > 0 OR repeated_rows > 0 OR skipped_stages > 0 OR out_of_order
