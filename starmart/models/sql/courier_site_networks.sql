WITH RECURSIVE
links AS (
    SELECT id_mensajero, id_sede FROM services WHERE -1 NOT IN (id_mensajero, id_sede)
    GROUP BY ALL HAVING count(*) >= 5
),
colleagues AS (
    SELECT DISTINCT a.id_mensajero AS one, b.id_mensajero AS other FROM links a JOIN links b USING (id_sede)
),
reached(id_mensajero, origin) AS (
    SELECT id_mensajero, id_mensajero FROM links
    UNION
    SELECT other, origin FROM reached JOIN colleagues ON one = id_mensajero WHERE origin < other
),
members AS (
    SELECT DISTINCT unnest(['courier', 'site']) AS member_kind, unnest([id_mensajero, id_sede]) AS member_id, network_id
    FROM links JOIN (SELECT id_mensajero, min(origin) AS network_id FROM reached GROUP BY 1) USING (id_mensajero)
)
SELECT *, count(*) FILTER (member_kind = 'courier') OVER network AS network_couriers,
    count(*) FILTER (member_kind = 'site') OVER network AS network_sites
FROM members WINDOW network AS (PARTITION BY network_id)
