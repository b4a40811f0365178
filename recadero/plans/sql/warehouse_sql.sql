-- uses: linked_events, dim_urgency, dim_courier
SELECT year(fecha)::INT AS Ano, quarter(fecha)::INT AS Trimestre, Categoria_Urgencia, Tipo_Vehiculo,
       count(*) AS Total_Estados, count(DISTINCT servicio_id) AS Total_Servicios
FROM linked_events
JOIN mensajeria_servicio s ON s.id = servicio_id
JOIN dim_urgency ON Urgencia_ID_Operacional = tipo_servicio_id
JOIN dim_courier ON Mensajero_ID_Operacional = mensajero_id
WHERE year(fecha) BETWEEN 2023 AND 2025
GROUP BY ALL
