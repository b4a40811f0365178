-- The lowest id is the one kept when all copies arrive in the same batch.
-- uses: parsed_events
SELECT servicio_id, estado_id, event_time, min(id) AS event_id
FROM parsed_events
WHERE servicio_id IS NOT NULL AND estado_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
