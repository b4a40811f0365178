-- uses: parsed_events
SELECT i.servicio_id, fecha_novedad, min(event_time) AS delivered_at,
       date_diff('microsecond', fecha_novedad, min(event_time)) / 3.6e9 AS recovery_hours
FROM mensajeria_novedadesservicio i
LEFT JOIN parsed_events e ON e.servicio_id = i.servicio_id AND state_name = 'Entregado en Destino'
    AND event_time BETWEEN fecha_novedad AND fecha_novedad + INTERVAL 2 HOUR
WHERE i.servicio_id IS NOT NULL AND fecha_novedad IS NOT NULL
GROUP BY 1, 2
