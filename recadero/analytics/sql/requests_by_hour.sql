-- uses: linked_events
SELECT hour(clock)::INT AS Hora_Del_Dia, count(DISTINCT servicio_id) AS Total_Servicios
FROM linked_events
WHERE state_name = 'Iniciado' AND microsecond(clock) = 0
GROUP BY ALL
