-- uses: active_services, known_cities, linked_events, service_delivery_times
SELECT origin_id AS origin_city_id, o.nombre AS origin_city,
       destination_id AS destination_city_id, d.nombre AS destination_city,
       count(*) AS deliveries, count(*) - count(hours) AS untimed,
       count(*) FILTER (is_outlier) AS outliers,
       avg(hours) FILTER (NOT is_outlier) AS mean_hours, max(hours) AS longest_hours
FROM active_services
LEFT JOIN service_delivery_times ON Servicio_ID_Operacional = servicio_id
JOIN known_cities o ON o.ciudad_id = origin_id
JOIN known_cities d ON d.ciudad_id = destination_id
WHERE servicio_id IN (SELECT servicio_id FROM linked_events WHERE state_name = 'Terminado completo')
GROUP BY ALL
