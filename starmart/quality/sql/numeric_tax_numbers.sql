SELECT cliente_id AS id_cliente, nit_cliente, coalesce(number, -1) AS nit_numero,
    number IS NOT NULL AS is_numeric
FROM (
    SELECT *, trim(nit_cliente, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+(\.0*)?')
            THEN try_cast(split_part(bare, '.', 1) AS BIGINT) END AS number
    FROM cliente
)
