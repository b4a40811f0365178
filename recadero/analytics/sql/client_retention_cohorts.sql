-- uses: active_services
WITH activity AS (
    SELECT DISTINCT cliente_id, date_trunc('month', requested_at)::DATE AS month
    FROM active_services JOIN cliente USING (cliente_id) WHERE requested_at IS NOT NULL
),
members AS (
    SELECT cliente_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_clients
    FROM activity GROUP BY cliente_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_clients,
       count(*) AS active_clients, count(*) / cohort_clients AS retention
FROM activity JOIN members USING (cliente_id)
GROUP BY 1, 2, 3
