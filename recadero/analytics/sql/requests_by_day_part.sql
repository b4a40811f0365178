-- uses: linked_events, dim_date, dim_time
SELECT Numero_Dia_Semana, Nombre_Dia_Semana, Franja_Horaria,
       count(DISTINCT servicio_id) AS Total_Servicios
FROM (SELECT *, unnest(range(24)) AS Hora_Del_Dia FROM dim_date)
JOIN (SELECT DISTINCT Hora_Del_Dia, Franja_Horaria FROM dim_time) USING (Hora_Del_Dia)
LEFT JOIN linked_events
    ON fecha = Fecha_Completa AND hour(clock) = Hora_Del_Dia AND state_name = 'Iniciado'
GROUP BY ALL
