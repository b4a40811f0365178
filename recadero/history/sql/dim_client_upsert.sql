-- uses: client_edits
WITH last_edit AS (
    SELECT DISTINCT ON (cliente_id) * FROM client_edits ORDER BY fecha_cambio DESC, cambio_id DESC
),
last_save AS (
    SELECT DISTINCT ON (cliente_id) * FROM client_edits WHERE NOT deletes
    ORDER BY fecha_cambio DESC, cambio_id DESC
),
clients AS (
    SELECT coalesce(c.cliente_id, s.cliente_id) AS id, c.cliente_id IS NULL AS is_new,
           if(s.cliente_id IS NULL, c.nombre, s.nombre) AS Nombre_Cliente,
           if(s.cliente_id IS NULL, c.sector, s.sector) AS Industria_Cliente
    FROM cliente c FULL JOIN last_save s ON s.cliente_id = c.cliente_id
)
SELECT row_number() OVER (ORDER BY is_new, id) AS Cliente_Key, id AS Cliente_ID_Operacional,
       Nombre_Cliente, Industria_Cliente, coalesce(deletes, false) AS is_deleted,
       fecha_cambio AS updated_at
FROM clients LEFT JOIN last_edit ON cliente_id = id
