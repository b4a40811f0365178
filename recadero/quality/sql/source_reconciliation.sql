-- uses: parsed_events
SELECT coalesce(strftime(fecha, '%Y-%m'), 'unknown') AS period, count(*) AS source_events,
       count(*) - count(s.id) AS without_service, count(s.id) AS fact_rows,
       count(s.id) FILTER (fecha IS NULL OR year(fecha) NOT BETWEEN 2023 AND 2025)
           AS without_date_key,
       count(s.id) FILTER (microsecond(clock) IS DISTINCT FROM 0) AS without_time_key,
       count(s.id) FILTER (event_time IS NULL) AS without_timestamp,
       count(s.id) FILTER (NOT state_known) AS without_state,
       count(s.id) FILTER (complete)
           - count(DISTINCT (s.id, estado_id, event_time)) FILTER (complete AND s.id IS NOT NULL)
           AS resent_rows
FROM (SELECT *, estado_id IS NOT NULL AND event_time IS NOT NULL AS complete FROM parsed_events)
LEFT JOIN mensajeria_servicio s ON s.id = servicio_id
GROUP BY ALL
