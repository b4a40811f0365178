-- The keys are those of a history that took all edits in one merge.
-- uses: client_edits
WITH states AS (
    SELECT cliente_id, NULL::TIMESTAMP AS since, false AS deletes, nombre, sector,
           NULL::BIGINT AS cambio_id
    FROM cliente
    UNION ALL (
        SELECT DISTINCT ON (cliente_id, fecha_cambio)
               cliente_id, fecha_cambio, deletes, nombre, sector, cambio_id
        FROM client_edits ORDER BY cambio_id DESC
    )
),
turns AS (
    SELECT * FROM states
    WINDOW by_time AS (PARTITION BY cliente_id ORDER BY since NULLS FIRST)
    QUALIFY deletes OR lag(deletes, 1, true) OVER by_time
        OR nombre IS DISTINCT FROM lag(nombre) OVER by_time
        OR sector IS DISTINCT FROM lag(sector) OVER by_time
),
bounded AS (
    SELECT *, lead(since) OVER (PARTITION BY cliente_id ORDER BY since NULLS FIRST) AS valid_to
    FROM turns
)
SELECT row_number() OVER (ORDER BY cambio_id NULLS FIRST, cliente_id) AS Cliente_Key,
       cliente_id AS Cliente_ID_Operacional,
       (row_number() OVER (PARTITION BY cliente_id ORDER BY since NULLS FIRST))::INT AS version,
       nombre AS Nombre_Cliente, sector AS Industria_Cliente, since AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM bounded WHERE NOT deletes
