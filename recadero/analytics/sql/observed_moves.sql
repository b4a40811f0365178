-- Per client, how often each state is followed by another, or by none, up to the first closing.
-- uses: linked_events
WITH kept AS (
    SELECT * FROM linked_events WHERE state_known AND event_time IS NOT NULL
    QUALIFY count(*) FILTER (state_name = 'Terminado completo') OVER (
        PARTITION BY servicio_id ORDER BY event_time, estado_id, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
),
moves AS (
    SELECT *, lead(estado_id) OVER (PARTITION BY servicio_id ORDER BY event_time, estado_id, id)
               AS next_id
    FROM kept
)
SELECT cliente_id, estado_id, state_name, next_id, count(*) AS observations
FROM moves JOIN mensajeria_servicio s ON s.id = servicio_id JOIN cliente USING (cliente_id)
GROUP BY ALL
