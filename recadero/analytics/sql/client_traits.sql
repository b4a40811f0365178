-- The cleaned names, and site addresses with their city, through which clients can be linked.
SELECT cliente_id, ciudad_id, trim(regexp_replace(lower(text), ' +', ' ', 'g'), ' ') AS cleaned
FROM (
    SELECT cliente_id, NULL AS ciudad_id, nombre AS text FROM cliente
    UNION ALL
    SELECT cliente_id, ciudad_id, direccion FROM sede
    WHERE ciudad_id IS NOT NULL AND cliente_id IN (SELECT cliente_id FROM cliente)
)
WHERE cleaned <> ''
