-- The clients who were current on 2025-10-01, and whether they then lapsed.
-- uses: active_services
SELECT cliente_id, count(*) FILTER (requested_at < '2025-10-01') AS requests,
       count(*) = requests AS lapsed
FROM active_services JOIN cliente USING (cliente_id)
WHERE requested_at >= DATE '2025-10-01' - 365 AND requested_at < DATE '2025-10-01' + 90
GROUP BY cliente_id HAVING requests > 0
