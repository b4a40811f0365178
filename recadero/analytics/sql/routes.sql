-- The active services between each pair of known cities.
-- uses: active_services, known_cities
SELECT origin_id AS origin_city_id, o.nombre AS origin_city,
       destination_id AS destination_city_id, d.nombre AS destination_city, count(*) AS services
FROM active_services
JOIN known_cities o ON o.ciudad_id = origin_id
JOIN known_cities d ON d.ciudad_id = destination_id
GROUP BY ALL
