-- uses: linked_events
SELECT servicio_id AS Servicio_ID_Operacional,
       min(event_time) FILTER (state_name = 'Iniciado') AS requested_at,
       min(event_time) FILTER (state_name = 'Con mensajero asignado') AS assigned_at,
       min(event_time) FILTER (state_name = 'Recogido en origen') AS picked_up_at,
       min(event_time) FILTER (state_name = 'Entregado en Destino') AS delivered_at,
       min(event_time) FILTER (state_name = 'Terminado completo') AS closed_at,
       count(*) AS event_count
FROM linked_events GROUP BY ALL
