-- uses: linked_events, main_flow
WITH steps AS (
    SELECT servicio_id, position,
           lag(position) OVER (PARTITION BY servicio_id ORDER BY event_time, position) AS earlier
    FROM linked_events JOIN main_flow USING (state_name) WHERE event_time IS NOT NULL
)
SELECT servicio_id, max(position) AS furthest_position,
       (max(position) - count(DISTINCT position))::INT AS skipped_states,
       count(*) - count(DISTINCT position) AS repeated_events,
       count(*) FILTER (position < earlier) AS backward_steps,
       skipped_states + repeated_events + backward_steps = 0 AS conforms
FROM steps GROUP BY servicio_id
