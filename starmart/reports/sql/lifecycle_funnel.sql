SELECT year, month, count(*) AS services, count(ts_iniciado) AS started, count(ts_asignado) AS assigned,
    count(ts_recogido) AS picked_up, count(ts_entregado) AS delivered, count(ts_cerrado) AS closed,
    count(asignacion + recogida + entrega + cierre) AS complete_in_order,
    count(*) FILTER (id_estado = -1) AS no_history
FROM services GROUP BY year, month
