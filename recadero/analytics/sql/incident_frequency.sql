-- uses: linked_events, latest_incidents
SELECT if(t.id IS NULL, 'Sin Novedad', t.nombre) AS Descripcion_Novedad,
       count(*) AS Total_Ocurrencias
FROM linked_events
LEFT JOIN latest_incidents USING (servicio_id)
LEFT JOIN catalogo t ON t.lista = 'tiponovedad' AND t.id = tipo_novedad_id
GROUP BY ALL
