-- uses: active_services, dim_urgency
SELECT sector AS Industria_Cliente, Categoria_Urgencia,
       count(DISTINCT cliente_id) AS clients, count(*) AS services
FROM active_services
JOIN cliente USING (cliente_id)
JOIN dim_urgency ON Urgencia_ID_Operacional = tipo_servicio_id
GROUP BY ALL
