-- uses: active_services, known_couriers, delivery_times
SELECT mensajero_id, count(servicio_id) AS services,
       count(*) FILTER (servicio_id IN (
           SELECT servicio_id FROM linked_events WHERE state_name = 'Terminado completo'
       )) AS finished,
       count(*) FILTER (had_incident) AS with_incident,
       avg(hours) AS mean_hours, median(hours) AS median_hours,
       rank() OVER (ORDER BY count(servicio_id) DESC) AS volume_rank
FROM known_couriers
LEFT JOIN active_services USING (mensajero_id)
LEFT JOIN delivery_times USING (servicio_id)
GROUP BY mensajero_id
