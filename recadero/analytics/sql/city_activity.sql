-- uses: active_services, known_cities
SELECT ciudad_id, nombre AS Ciudad, province AS Departamento,
       count(*) FILTER (leaves) AS services_out, count(*) FILTER (NOT leaves) AS services_in,
       count(DISTINCT servicio_id) AS services_total
FROM (
    SELECT servicio_id, unnest([origin_id, destination_id]) AS ciudad_id,
           unnest([true, false]) AS leaves
    FROM active_services
)
JOIN known_cities USING (ciudad_id)
GROUP BY ALL
