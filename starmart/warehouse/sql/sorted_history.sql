SELECT row_number() OVER (ORDER BY id_servicio NULLS LAST, ts DESC NULLS LAST, id_estado DESC NULLS LAST)
    AS position, id_servicio, ts, id_estado
FROM history
