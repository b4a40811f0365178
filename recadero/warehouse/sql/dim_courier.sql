-- uses: known_couriers, usual_vehicles
SELECT row_number() OVER (ORDER BY mensajero_id) AS Mensajero_Key,
       mensajero_id AS Mensajero_ID_Operacional, full_name AS Nombre_Mensajero,
       coalesce(vehicle, 'No asignado') AS Tipo_Vehiculo
FROM known_couriers LEFT JOIN usual_vehicles USING (mensajero_id)
