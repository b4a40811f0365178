-- uses: linked_events
WITH reports AS (
    SELECT DISTINCT * FROM mensajeria_novedadesservicio
    WHERE fecha_novedad IS NOT NULL AND servicio_id IN (SELECT id FROM mensajeria_servicio)
),
decisive AS (
    SELECT * FROM linked_events WHERE state_known AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY servicio_id, event_time ORDER BY estado_id DESC, id DESC
    ) = 1
)
SELECT r.*, e.id AS event_id, state_name,
       date_diff('microsecond', event_time, fecha_novedad) / 3.6e9 AS hours_since_event
FROM reports r
ASOF LEFT JOIN decisive e ON e.servicio_id = r.servicio_id AND r.fecha_novedad >= e.event_time
