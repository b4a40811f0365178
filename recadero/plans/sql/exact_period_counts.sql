-- The true figures that the daily sketches estimate.
-- uses: linked_events
SELECT time_level, date_trunc(time_level, fecha)::DATE AS period_start, count(*) AS events,
       count(DISTINCT servicio_id) AS services, count(DISTINCT c.cliente_id) AS clients
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS time_level FROM linked_events)
JOIN mensajeria_servicio s ON s.id = servicio_id
LEFT JOIN cliente c ON c.cliente_id = s.cliente_id
WHERE year(fecha) BETWEEN 2023 AND 2025
GROUP BY ALL
