-- uses: services_per_site
SELECT Nombre_Cliente, Nombre_Sede, sum(Total_Servicios)::BIGINT AS Total_Servicios,
       Nombre_Sede || ' (' || Nombre_Cliente || ')' AS Sede_Cliente
FROM services_per_site
GROUP BY ALL
ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 20
