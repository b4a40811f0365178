-- uses: linked_events, dim_date
SELECT Ano, Nombre_Mes, count(DISTINCT servicio_id) AS Total_Servicios,
       Nombre_Mes || ' ' || Ano AS Mes_Ano
FROM linked_events JOIN dim_date ON Fecha_Completa = fecha
GROUP BY ALL
