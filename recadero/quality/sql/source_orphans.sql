WITH refs(child_table, child_column, parent) AS (
    VALUES ('mensajeria_estadosservicio', 'servicio_id', 'service'),
           ('mensajeria_estadosservicio', 'estado_id', 'estado'),
           ('mensajeria_servicio', 'cliente_id', 'client'),
           ('mensajeria_servicio', 'usuario_id', 'requester'),
           ('mensajeria_servicio', 'mensajero_id', 'courier'),
           ('mensajeria_servicio', 'tipo_vehiculo_id', 'tipovehiculo'),
           ('mensajeria_servicio', 'tipo_servicio_id', 'tiposervicio'),
           ('mensajeria_servicio', 'destino_id', 'destination'),
           ('mensajeria_destinoservicio', 'ciudad_id', 'city'),
           ('mensajeria_novedadesservicio', 'servicio_id', 'service'),
           ('mensajeria_novedadesservicio', 'tipo_novedad_id', 'tiponovedad'),
           ('sede', 'cliente_id', 'client'),
           ('sede', 'ciudad_id', 'city'),
           ('clientes_usuario', 'sede_id', 'site'),
           ('clientes_mensajero', 'user_id', 'person'),
           ('ciudad', 'departamento_id', 'departamento')
),
records(child_table, record) AS (
    SELECT 'mensajeria_estadosservicio', to_json(t) FROM mensajeria_estadosservicio t
    UNION ALL SELECT 'mensajeria_servicio', to_json(t) FROM mensajeria_servicio t
    UNION ALL SELECT 'mensajeria_destinoservicio', to_json(t) FROM mensajeria_destinoservicio t
    UNION ALL SELECT 'mensajeria_novedadesservicio', to_json(t) FROM mensajeria_novedadesservicio t
    UNION ALL SELECT 'sede', to_json(t) FROM sede t
    UNION ALL SELECT 'clientes_usuario', to_json(t) FROM clientes_usuario t
    UNION ALL SELECT 'clientes_mensajero', to_json(t) FROM clientes_mensajero t
    UNION ALL SELECT 'ciudad', to_json(t) FROM ciudad t
),
ids(parent, id) AS (
    SELECT lista, id FROM catalogo
    UNION ALL SELECT 'service', id FROM mensajeria_servicio
    UNION ALL SELECT 'client', cliente_id FROM cliente
    UNION ALL SELECT 'requester', id FROM clientes_usuario
    UNION ALL SELECT 'courier', id FROM clientes_mensajero
    UNION ALL SELECT 'destination', id FROM mensajeria_destinoservicio
    UNION ALL SELECT 'city', ciudad_id FROM ciudad
    UNION ALL SELECT 'site', sede_id FROM sede
    UNION ALL SELECT 'person', id FROM auth_user
),
referring AS (
    SELECT *, (record ->> child_column)::BIGINT AS value
    FROM refs LEFT JOIN records USING (child_table)
)
SELECT child_table, child_column, count(record) AS total_rows,
       count(record) - count(value) AS null_rows, count(value) - count(id) AS orphan_rows,
       count(DISTINCT value) - count(DISTINCT id) AS orphan_ids
FROM referring r LEFT JOIN ids ON ids.parent = r.parent AND id = value
GROUP BY ALL
