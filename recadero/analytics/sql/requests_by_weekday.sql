-- uses: linked_events, dim_date
SELECT Nombre_Dia_Semana, count(DISTINCT servicio_id) AS Total_Servicios
FROM linked_events JOIN dim_date ON Fecha_Completa = fecha
WHERE state_name = 'Iniciado'
GROUP BY ALL
