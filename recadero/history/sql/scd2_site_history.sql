WITH states AS (
    SELECT sede_id, NULL::TIMESTAMP AS since, false AS deletes,
           json_array(nombre, direccion, cliente_id, ciudad_id) AS content,
           nombre, direccion, cliente_id, ciudad_id
    FROM sede
    UNION ALL (
        SELECT DISTINCT ON (sede_id, taken_at) sede_id, taken_at, operacion = 'D',
               json_array(nombre, direccion, cliente_id, ciudad_id),
               nombre, direccion, cliente_id, ciudad_id
        FROM maestro_cambios
        JOIN (SELECT unnest(['2024-01-01', '2025-01-01', '2026-01-01'])::TIMESTAMP AS taken_at)
            ON fecha_cambio < taken_at
        WHERE entidad = 'sede' AND sede_id IS NOT NULL
        ORDER BY fecha_cambio DESC, cambio_id DESC
    )
),
turns AS (
    SELECT * FROM states
    WINDOW by_time AS (PARTITION BY sede_id ORDER BY since NULLS FIRST)
    QUALIFY deletes OR lag(deletes, 1, true) OVER by_time OR content <> lag(content) OVER by_time
),
bounded AS (
    SELECT *, lead(since) OVER (PARTITION BY sede_id ORDER BY since NULLS FIRST) AS valid_to
    FROM turns
)
SELECT row_number() OVER (ORDER BY since NULLS FIRST, sede_id) AS Sede_Key, sede_id, nombre,
       direccion, cliente_id, ciudad_id, since AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM bounded WHERE NOT deletes
