-- Per courier, the vehicle type on most of their services.
SELECT mensajero_id, tipo_vehiculo_id, v.nombre AS vehicle
FROM (
    SELECT mensajero_id, first(tipo_vehiculo_id ORDER BY uses DESC, tipo_vehiculo_id)
               AS tipo_vehiculo_id
    FROM (
        SELECT mensajero_id, tipo_vehiculo_id, count(*) AS uses
        FROM mensajeria_servicio GROUP BY ALL
    )
    WHERE mensajero_id IS NOT NULL AND tipo_vehiculo_id IS NOT NULL
    GROUP BY mensajero_id
)
LEFT JOIN catalogo v ON v.lista = 'tipovehiculo' AND v.id = tipo_vehiculo_id
