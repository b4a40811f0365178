-- uses: active_services, known_cities
SELECT date_trunc('hour', event_time) AS hour_start, ciudad_id,
       count(DISTINCT servicio_id) AS services
FROM linked_events
JOIN active_services USING (servicio_id)
LEFT JOIN known_cities ON ciudad_id = origin_id
WHERE state_name = 'Iniciado' AND event_time IS NOT NULL
GROUP BY ALL
