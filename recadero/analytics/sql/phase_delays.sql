-- uses: phase_waits
SELECT Fase, avg(micros) / 3.6e9 AS Tiempo_Promedio_Horas FROM phase_waits GROUP BY ALL
