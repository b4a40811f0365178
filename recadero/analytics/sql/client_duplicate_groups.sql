-- uses: client_traits
WITH RECURSIVE links AS (
    SELECT cliente_id AS one, min(cliente_id) OVER (PARTITION BY ciudad_id, cleaned) AS other
    FROM client_traits
),
edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached(cliente_id, origin) AS (
    SELECT cliente_id, cliente_id FROM cliente
    UNION
    SELECT other, origin FROM reached JOIN edges ON one = cliente_id WHERE origin < other
)
SELECT cliente_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY cliente_id
