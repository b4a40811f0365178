-- Each ordering client's requests, and the shares of them that make up its profile.
-- uses: active_services, dim_urgency
SELECT cliente_id, count(*) AS requests,
       count(*) FILTER (hour(requested_at) < 6) / count(*) AS small_hours,
       count(*) FILTER (hour(requested_at) BETWEEN 6 AND 11) / count(*) AS morning,
       count(*) FILTER (hour(requested_at) BETWEEN 12 AND 17) / count(*) AS afternoon,
       count(*) FILTER (hour(requested_at) > 17) / count(*) AS evening,
       count(*) FILTER (isodow(requested_at) > 5) / count(*) AS weekend,
       count(*) FILTER (Categoria_Urgencia = 'Alta') / count(*) AS high,
       count(*) FILTER (Categoria_Urgencia = 'Media') / count(*) AS medium
FROM active_services
JOIN cliente USING (cliente_id)
LEFT JOIN dim_urgency ON Urgencia_ID_Operacional = tipo_servicio_id
WHERE requested_at IS NOT NULL
GROUP BY ALL
