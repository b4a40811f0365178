-- uses: fact_with_event_id
SELECT * EXCLUDE (Servicio_Estado_Key) FROM fact_with_event_id
