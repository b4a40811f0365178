-- uses: delivery_times
SELECT avg(hours) AS Tiempo_Promedio_Total_Horas FROM delivery_times
