-- The hours from first event to last closing of each service that took under 1000.
-- uses: linked_events
SELECT servicio_id, date_diff(
           'microsecond', min(event_time),
           max(event_time) FILTER (state_name = 'Terminado completo')
       ) / 3.6e9 AS hours
FROM linked_events WHERE state_known
GROUP BY ALL HAVING hours < 1000
