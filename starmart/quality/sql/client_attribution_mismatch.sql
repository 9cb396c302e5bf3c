SELECT billed_client, id_cliente AS reported_client, count(*) AS services, min(date) AS first_date,
    max(date) AS last_date
FROM services WHERE billed_client <> id_cliente GROUP BY ALL
