-- uses: active_services, dim_urgency
WITH outcomes AS (
    SELECT requested_at, Categoria_Urgencia, (
               SELECT min(event_time) FROM linked_events e
               WHERE e.servicio_id = a.servicio_id AND state_name = 'Entregado en Destino'
                 AND event_time >= requested_at
           ) AS delivered_at
    FROM active_services a JOIN dim_urgency ON Urgencia_ID_Operacional = tipo_servicio_id
    WHERE requested_at IS NOT NULL
)
SELECT date_trunc('month', requested_at)::DATE AS request_month, Categoria_Urgencia,
       count(*) AS services, count(delivered_at) AS delivered,
       count(*) FILTER (CASE Categoria_Urgencia
           WHEN 'Alta' THEN delivered_at < requested_at + INTERVAL 1 HOUR
           WHEN 'Media' THEN delivered_at <= requested_at + INTERVAL 3 HOUR
           ELSE delivered_at::DATE = requested_at::DATE END) AS on_time,
       on_time / nullif(delivered, 0) AS on_time_rate
FROM outcomes GROUP BY 1, 2
