-- uses: active_services, known_couriers
WITH trips AS (
    SELECT mensajero_id, tipo_vehiculo_id,
           (date_trunc('month', requested_at) + INTERVAL 1 MONTH)::DATE AS seen_on
    FROM active_services JOIN known_couriers USING (mensajero_id)
    WHERE requested_at IS NOT NULL AND tipo_vehiculo_id IS NOT NULL
),
usual AS (
    SELECT m.mensajero_id, m.seen_on AS valid_from, t.tipo_vehiculo_id
    FROM (SELECT DISTINCT mensajero_id, seen_on FROM trips) m
    JOIN trips t ON t.mensajero_id = m.mensajero_id AND t.seen_on <= m.seen_on
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY m.mensajero_id, m.seen_on ORDER BY count(*) DESC, t.tipo_vehiculo_id
    ) = 1
),
turns AS (
    SELECT * FROM usual
    QUALIFY tipo_vehiculo_id IS DISTINCT FROM
        lag(tipo_vehiculo_id) OVER (PARTITION BY mensajero_id ORDER BY valid_from)
)
SELECT mensajero_id, (row_number() OVER by_time)::INT AS version, tipo_vehiculo_id,
       coalesce(v.nombre, 'No asignado') AS Tipo_Vehiculo, valid_from,
       lead(valid_from) OVER by_time AS valid_to, valid_to IS NULL AS is_current
FROM turns LEFT JOIN catalogo v ON v.lista = 'tipovehiculo' AND v.id = tipo_vehiculo_id
WINDOW by_time AS (PARTITION BY mensajero_id ORDER BY valid_from)
