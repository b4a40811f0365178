WITH cells AS (
    SELECT 'mensajeria_estadosservicio' AS table_name, to_json(t) AS record
    FROM mensajeria_estadosservicio t
    UNION ALL SELECT 'mensajeria_servicio', to_json(t) FROM mensajeria_servicio t
    UNION ALL SELECT 'mensajeria_destinoservicio', to_json(t) FROM mensajeria_destinoservicio t
    UNION ALL SELECT 'mensajeria_novedadesservicio', to_json(t) FROM mensajeria_novedadesservicio t
    UNION ALL SELECT 'cliente', to_json(t) FROM cliente t
    UNION ALL SELECT 'sede', to_json(t) FROM sede t
    UNION ALL SELECT 'clientes_usuario', to_json(t) FROM clientes_usuario t
    UNION ALL SELECT 'clientes_mensajero', to_json(t) FROM clientes_mensajero t
    UNION ALL SELECT 'auth_user', to_json(t) FROM auth_user t
    UNION ALL SELECT 'ciudad', to_json(t) FROM ciudad t
    UNION ALL SELECT 'catalogo', to_json(t) FROM catalogo t
)
SELECT table_name, column_name, count(record) AS row_count,
       count(record) - count(record ->> column_name) AS null_count,
       CASE WHEN data_type = 'VARCHAR'
            THEN coalesce(sum(length(record ->> column_name)), 0)::BIGINT END AS text_length
FROM information_schema.columns LEFT JOIN cells USING (table_name)
WHERE table_name IN (
    'mensajeria_estadosservicio', 'mensajeria_servicio', 'mensajeria_destinoservicio',
    'mensajeria_novedadesservicio', 'cliente', 'sede', 'clientes_usuario', 'clientes_mensajero',
    'auth_user', 'ciudad', 'catalogo'
)
GROUP BY table_name, column_name, data_type
