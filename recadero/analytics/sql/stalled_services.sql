-- uses: linked_events
SELECT servicio_id, state_name, event_time AS last_event_at,
       date_diff('microsecond', event_time, max(event_time) OVER ()) / 3.6e9 AS idle_hours
FROM linked_events WHERE state_known AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY servicio_id ORDER BY event_time DESC, estado_id DESC) = 1
    AND servicio_id NOT IN (
        SELECT servicio_id FROM linked_events WHERE state_name IN ('Terminado completo', 'Anulado'))
    AND idle_hours >= 24
