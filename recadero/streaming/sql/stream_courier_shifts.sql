-- uses: parsed_events, known_couriers
WITH instants AS (
    SELECT mensajero_id, event_time, count(*) AS events
    FROM parsed_events
    JOIN mensajeria_servicio s ON s.id = servicio_id
    JOIN known_couriers USING (mensajero_id)
    WHERE event_time IS NOT NULL AND state_name <> 'Iniciado'
    GROUP BY ALL
),
paused AS (
    SELECT *, event_time > INTERVAL 2 HOUR
               + lag(event_time) OVER (PARTITION BY mensajero_id ORDER BY event_time) AS after_pause
    FROM instants
),
numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (
               PARTITION BY mensajero_id ORDER BY event_time ROWS UNBOUNDED PRECEDING
           ) AS shift
    FROM paused
)
SELECT mensajero_id, min(event_time) AS shift_start, max(event_time) AS shift_end,
       sum(events)::BIGINT AS event_count
FROM numbered GROUP BY mensajero_id, shift
