-- uses: linked_events
SELECT servicio_id, estado_id, state_name, event_time AS updated_at,
       min(event_time) OVER service AS first_seen_at, count(*) OVER service AS event_count
FROM linked_events WHERE state_known AND event_time IS NOT NULL
WINDOW service AS (PARTITION BY servicio_id)
QUALIFY row_number() OVER (PARTITION BY servicio_id ORDER BY event_time DESC, estado_id DESC) = 1
