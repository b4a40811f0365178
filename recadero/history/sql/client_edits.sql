SELECT DISTINCT cambio_id, fecha_cambio, operacion = 'D' AS deletes, cliente_id, nombre, sector
FROM maestro_cambios WHERE entidad = 'cliente' AND cliente_id IS NOT NULL
