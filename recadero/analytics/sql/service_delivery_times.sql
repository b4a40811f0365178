-- uses: linked_events
SELECT servicio_id AS Servicio_ID_Operacional, min(event_time) AS started_at,
       max(event_time) FILTER (state_name = 'Terminado completo') AS closed_at,
       date_diff('microsecond', started_at, closed_at) / 3.6e9 AS hours, hours >= 1000 AS is_outlier
FROM linked_events WHERE state_known
GROUP BY servicio_id HAVING closed_at IS NOT NULL
