-- uses: linked_events
WITH visits AS (
    SELECT servicio_id, estado_id, state_name, min(event_time) AS first_at
    FROM linked_events WHERE event_time IS NOT NULL AND state_name IS NOT NULL
    GROUP BY ALL
),
paths AS (
    SELECT string_agg(state_name, ' -> ' ORDER BY first_at, estado_id) AS variant
    FROM visits GROUP BY servicio_id
)
SELECT variant, count(*) AS services, count(*) / sum(count(*)) OVER () AS share
FROM paths GROUP BY variant
