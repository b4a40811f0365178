-- The services that have an event, with their two ends and their request time.
-- uses: linked_events
SELECT s.* EXCLUDE (id), e.servicio_id, e.requested_at, site.sede_id,
       site.ciudad_id AS origin_id, d.ciudad_id AS destination_id, d.direccion,
       EXISTS (FROM mensajeria_novedadesservicio i WHERE i.servicio_id = s.id) AS had_incident
FROM mensajeria_servicio s
JOIN (
    SELECT servicio_id, min(event_time) FILTER (state_name = 'Iniciado') AS requested_at
    FROM linked_events GROUP BY ALL
) e ON e.servicio_id = s.id
LEFT JOIN clientes_usuario r ON r.id = s.usuario_id
LEFT JOIN sede site ON site.sede_id = r.sede_id
LEFT JOIN mensajeria_destinoservicio d ON d.id = s.destino_id
