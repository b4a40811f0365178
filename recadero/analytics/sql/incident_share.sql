-- uses: incident_frequency
SELECT *, 100 * Total_Ocurrencias / sum(Total_Ocurrencias) OVER () AS Porcentaje
FROM incident_frequency
