SELECT *, (SELECT count(*) FROM services s WHERE s.hora = h.hora) AS services,
    (SELECT count(*) FROM incidents i WHERE i.hora = h.hora) AS incidents,
    ['Madrugada (00-05)', 'Manana (06-11)', 'Tarde (12-17)', 'Noche (18-23)'][hora // 6 + 1] AS shift
FROM hours h
