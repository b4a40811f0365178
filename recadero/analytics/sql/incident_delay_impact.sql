-- uses: active_services, delivery_times
WITH affected AS (
    SELECT servicio_id, tipo_novedad_id, count(*) AS reports
    FROM (SELECT DISTINCT * FROM mensajeria_novedadesservicio)
    JOIN active_services USING (servicio_id)
    GROUP BY ALL
),
types AS (
    SELECT t.id AS tipo_novedad_id, t.nombre AS description,
           coalesce(sum(reports), 0)::BIGINT AS reports, count(servicio_id) AS services,
           avg(hours) AS mean_hours, (
               SELECT avg(hours) FROM delivery_times JOIN active_services USING (servicio_id)
               WHERE NOT had_incident
           ) AS baseline_hours
    FROM catalogo t
    LEFT JOIN affected a ON a.tipo_novedad_id = t.id
    LEFT JOIN delivery_times USING (servicio_id)
    WHERE t.lista = 'tiponovedad'
    GROUP BY t.id, t.nombre
)
SELECT *, mean_hours / nullif(baseline_hours, 0) AS slowdown FROM types
