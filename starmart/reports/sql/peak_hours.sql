SELECT hora, franja_horaria, periodo_dia, count(*) AS services,
    (sum(count(*)) OVER (PARTITION BY hora // 2))::BIGINT AS band_services,
    row_number() OVER (ORDER BY count(*) DESC, hora) AS position
FROM services JOIN hours USING (hora) GROUP BY hora, franja_horaria, periodo_dia
