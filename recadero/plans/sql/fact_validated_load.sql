-- uses: fact_with_event_id
SELECT Servicio_Estado_ID, Servicio_ID_Operacional, concat_ws(',',
           if(Fecha_Key IS NULL, 'Fecha_Key', NULL),
           if(clock IS NULL, 'Hora_Key', NULL),
           if(Cliente_Key IS NULL, 'Cliente_Key', NULL),
           if(Sede_Origen_Key IS NULL, 'Sede_Origen_Key', NULL),
           if(Geografia_Destino_Key IS NULL, 'Geografia_Destino_Key', NULL),
           if(Estado_Servicio_Key IS NULL, 'Estado_Servicio_Key', NULL),
           if(Direccion_Destino IS NULL, 'Direccion_Destino', NULL),
           if(Timestamp_Estado IS NULL, 'Timestamp_Estado', NULL)) AS reasons
FROM fact_with_event_id JOIN parsed_events ON id = Servicio_Estado_ID
WHERE reasons <> ''
