-- The fact, with the id of the event behind each row.
-- uses: state_events_enriched, parsed_events, dim_date, dim_time, dim_client, dim_site
-- uses: dim_geography, dim_courier, dim_state, dim_urgency, dim_incident
SELECT x.Servicio_Estado_ID,
       row_number() OVER (ORDER BY x.Servicio_Estado_ID) AS Servicio_Estado_Key,
       Fecha_Key, Hora_Key, c.Cliente_Key, Sede_Key AS Sede_Origen_Key,
       g.Geografia_Key AS Geografia_Destino_Key, coalesce(Mensajero_Key, -1) AS Mensajero_Key,
       Estado_Servicio_Key, coalesce(Urgencia_Servicio_Key, -1) AS Urgencia_Servicio_Key,
       coalesce(Novedad_Key, 1) AS Novedad_Key, Servicio_ID_Operacional, Direccion_Destino,
       event_time AS Timestamp_Estado, 1 AS Contador_Estados
FROM state_events_enriched x
JOIN parsed_events e ON e.id = x.Servicio_Estado_ID
LEFT JOIN dim_date ON Fecha_Completa = x.fecha
LEFT JOIN dim_time ON Hora_Completa::TIME = e.clock
LEFT JOIN dim_client c ON Cliente_ID_Operacional = x.cliente_id
LEFT JOIN dim_site ON Sede_ID_Operacional = x.Sede_Origen_ID
LEFT JOIN dim_geography g ON Ciudad_ID_Operacional = x.Geografia_Destino_ID
LEFT JOIN dim_courier ON Mensajero_ID_Operacional = x.mensajero_id
LEFT JOIN dim_state ON Orden_Estado = x.estado_id
LEFT JOIN dim_urgency ON Urgencia_ID_Operacional = x.tipo_servicio_id
LEFT JOIN dim_incident ON Novedad_ID_Operacional = x.Tipo_Novedad_ID AND Novedad_Key > 1
