-- uses: routes
SELECT * FROM routes ORDER BY services DESC, origin_city_id, destination_city_id LIMIT 20
