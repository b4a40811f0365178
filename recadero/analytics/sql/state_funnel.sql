-- uses: active_services, main_flow
WITH journeys AS (
    SELECT date_trunc('month', requested_at)::DATE AS request_month,
           list(DISTINCT position) AS visited
    FROM active_services JOIN linked_events USING (servicio_id) JOIN main_flow USING (state_name)
    WHERE requested_at IS NOT NULL
    GROUP BY servicio_id, requested_at
)
SELECT request_month, position, state_name,
       count(*) FILTER (list_contains(visited, position)) AS reached,
       count(*) FILTER (list_max(visited) = position) AS stopped, reached / count(*) AS reach_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS position FROM journeys) JOIN main_flow USING (position)
GROUP BY 1, 2, 3
