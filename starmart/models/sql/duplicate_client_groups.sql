WITH RECURSIVE
keyed AS (
    SELECT cliente_id, CASE WHEN lower(n.text) NOT IN ('no aplica', 'nan', 'none') THEN lower(n.text) END AS name_key,
        regexp_replace(split_part(t.text, '-', 1), '\.0$', '') AS tax_body,
        nullif(ltrim(regexp_replace(tax_body, '[^0-9]', '', 'g'), '0'), '') AS tax_key
    FROM cliente LEFT JOIN cleaned n ON n.raw = nombre LEFT JOIN cleaned t ON t.raw = nit_cliente
),
links AS (
    SELECT a.cliente_id AS one, b.cliente_id AS other FROM keyed a JOIN keyed b USING (name_key)
    UNION
    SELECT a.cliente_id, b.cliente_id FROM keyed a JOIN keyed b USING (tax_key)
),
reached(id_cliente, origin) AS (
    SELECT cliente_id, cliente_id FROM cliente
    UNION
    SELECT other, origin FROM reached JOIN links ON one = id_cliente
)
SELECT id_cliente, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY id_cliente
