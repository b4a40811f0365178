-- The active services of each site that has a known owner.
-- uses: active_services
SELECT c.cliente_id, c.nombre AS Nombre_Cliente, s.sede_id, s.nombre AS Nombre_Sede,
       count(*) AS Total_Servicios
FROM active_services a
JOIN sede s ON s.sede_id = a.sede_id
JOIN cliente c ON c.cliente_id = s.cliente_id
GROUP BY ALL
