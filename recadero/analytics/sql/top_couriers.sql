-- uses: active_services, known_couriers
SELECT full_name AS Nombre_Mensajero, count(*) AS Total_Servicios_Prestados
FROM active_services JOIN known_couriers USING (mensajero_id)
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15
