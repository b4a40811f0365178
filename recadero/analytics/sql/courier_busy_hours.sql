-- uses: linked_events, known_couriers
SELECT hour(event_time)::INT AS Hora_Del_Dia, count(DISTINCT k.mensajero_id) AS couriers,
       count(DISTINCT servicio_id) AS services
FROM linked_events
JOIN mensajeria_servicio s ON s.id = servicio_id
LEFT JOIN known_couriers k ON k.mensajero_id = s.mensajero_id
WHERE event_time IS NOT NULL AND state_name <> 'Iniciado'
GROUP BY ALL
