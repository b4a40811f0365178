-- The events whose service exists.
-- uses: parsed_events
SELECT * FROM parsed_events WHERE servicio_id IN (SELECT id FROM mensajeria_servicio)
