-- uses: active_services
SELECT count(*) AS total_clients, count(*) FILTER (served) AS clients_with_services,
       count(*) FILTER (NOT served) AS clients_without_services
FROM (
    SELECT EXISTS (FROM active_services a WHERE a.cliente_id = c.cliente_id) AS served
    FROM cliente c
)
