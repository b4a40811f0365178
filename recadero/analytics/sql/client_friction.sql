-- uses: active_services, phase_waits
WITH usual AS (
    SELECT cliente_id, tipo_novedad_id AS top_incident_type_id
    FROM active_services JOIN mensajeria_novedadesservicio USING (servicio_id)
    WHERE tipo_novedad_id IS NOT NULL
    GROUP BY cliente_id, tipo_novedad_id
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id ORDER BY count(DISTINCT servicio_id) DESC, tipo_novedad_id
    ) = 1
),
pickups AS (
    SELECT cliente_id, avg(hours) AS mean_pickup_hours
    FROM phase_waits JOIN active_services USING (servicio_id)
    WHERE Fase = 'Con mensajero asignado -> Recogido en origen'
    GROUP BY ALL
)
SELECT * FROM (
    SELECT cliente_id, count(*) AS services, avg(had_incident::INT) AS incident_rate
    FROM active_services JOIN cliente USING (cliente_id) GROUP BY ALL
)
LEFT JOIN usual USING (cliente_id)
LEFT JOIN pickups USING (cliente_id)
