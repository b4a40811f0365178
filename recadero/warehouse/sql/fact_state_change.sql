-- uses: fact_with_event_id
SELECT * EXCLUDE (Servicio_Estado_ID) FROM fact_with_event_id
