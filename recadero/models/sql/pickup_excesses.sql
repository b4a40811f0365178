-- Each wait until pickup, as a logarithm, less the mean of its service level.
-- uses: phase_waits, known_couriers
SELECT mensajero_id, cliente_id,
       ln(1 + 60 * hours) - avg(ln(1 + 60 * hours)) OVER (PARTITION BY tipo_servicio_id) AS excess
FROM phase_waits
JOIN mensajeria_servicio s ON s.id = servicio_id
JOIN known_couriers USING (mensajero_id)
JOIN cliente USING (cliente_id)
WHERE Fase = 'Con mensajero asignado -> Recogido en origen'
