-- uses: linked_events, dim_date
WITH dated AS (
    SELECT DISTINCT servicio_id, date_trunc('month', fecha)::DATE AS month
    FROM linked_events WHERE year(fecha) BETWEEN 2023 AND 2025
),
ordered AS (
    SELECT cliente_id, month, servicio_id FROM dated JOIN mensajeria_servicio ON id = servicio_id
)
SELECT nombre AS Nombre_Cliente, Ano, Nombre_Mes, Numero_Mes,
       count(servicio_id) AS Total_Servicios, Nombre_Mes || ' ' || Ano AS Mes_Ano
FROM (SELECT *, unnest((SELECT list(DISTINCT month) FROM dated)) AS month FROM cliente)
LEFT JOIN ordered USING (cliente_id, month)
JOIN dim_date ON Fecha_Completa = month
GROUP BY ALL
