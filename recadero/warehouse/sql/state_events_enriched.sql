-- uses: latest_incidents
SELECT e.id AS Servicio_Estado_ID, s.id AS Servicio_ID_Operacional, estado_id, fecha, hora,
       cliente_id, mensajero_id, tipo_servicio_id, sede_id AS Sede_Origen_ID,
       ciudad_id AS Geografia_Destino_ID, direccion AS Direccion_Destino,
       tipo_novedad_id AS Tipo_Novedad_ID
FROM mensajeria_servicio s
LEFT JOIN clientes_usuario r ON r.id = s.usuario_id
LEFT JOIN mensajeria_destinoservicio d ON d.id = s.destino_id
LEFT JOIN latest_incidents i ON i.servicio_id = s.id
JOIN mensajeria_estadosservicio e ON e.servicio_id = s.id
