-- uses: known_couriers
SELECT mensajero_id, tipo_vehiculo_id, v.nombre AS vehicle, count(*) AS services,
       count(*) / sum(count(*)) OVER (PARTITION BY mensajero_id) AS share,
       (row_number() OVER (PARTITION BY mensajero_id ORDER BY count(*) DESC, tipo_vehiculo_id))::INT
           AS vehicle_rank
FROM mensajeria_servicio
JOIN known_couriers USING (mensajero_id)
LEFT JOIN catalogo v ON v.lista = 'tipovehiculo' AND v.id = tipo_vehiculo_id
WHERE tipo_vehiculo_id IS NOT NULL
GROUP BY mensajero_id, tipo_vehiculo_id, v.nombre
