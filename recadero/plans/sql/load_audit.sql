-- uses: warehouse_refresh, known_cities, known_couriers, linked_events
SELECT table_name, TIMESTAMP '2026-01-15 02:00:00' AS loaded_at,
       count(kept) AS rows_read, count(*) FILTER (NOT kept) AS rows_dropped,
       row_count AS rows_written
FROM warehouse_refresh
LEFT JOIN (
    SELECT 3 AS step, true AS kept FROM cliente
    UNION ALL SELECT 4, ciudad_id IN (SELECT ciudad_id FROM known_cities) FROM ciudad
    UNION ALL SELECT 5, true FROM sede
    UNION ALL SELECT 6, id IN (SELECT mensajero_id FROM known_couriers) FROM clientes_mensajero
    UNION ALL SELECT 7, true FROM catalogo WHERE lista = 'tiposervicio'
    UNION ALL SELECT 8, true FROM catalogo WHERE lista = 'estado'
    UNION ALL SELECT 9, true FROM catalogo WHERE lista = 'tiponovedad'
    UNION ALL SELECT 10, id IN (SELECT id FROM linked_events) FROM mensajeria_estadosservicio
) USING (step)
GROUP BY table_name, row_count
