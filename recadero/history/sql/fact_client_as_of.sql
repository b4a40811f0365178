-- uses: linked_events, scd2_client_history
SELECT e.id AS Servicio_Estado_ID, cliente_id, event_time AS Timestamp_Estado,
       version, Nombre_Cliente, Industria_Cliente
FROM linked_events e
JOIN mensajeria_servicio s ON s.id = servicio_id
LEFT JOIN scd2_client_history ON Cliente_ID_Operacional = cliente_id
    AND coalesce(valid_from, '-infinity') <= event_time
    AND event_time < coalesce(valid_to, 'infinity')
