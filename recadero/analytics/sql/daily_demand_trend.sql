-- uses: active_services, known_cities, dim_date
WITH counted AS (
    SELECT ciudad_id, requested_at::DATE AS day, count(*) AS requests
    FROM active_services JOIN known_cities ON ciudad_id = origin_id
    WHERE year(requested_at) BETWEEN 2023 AND 2025
    GROUP BY ALL
),
dense AS (
    SELECT ciudad_id, day, coalesce(requests, 0) AS requests
    FROM (
        SELECT ciudad_id, unnest((SELECT list(Fecha_Completa) FROM dim_date)) AS day
        FROM (SELECT DISTINCT ciudad_id FROM counted)
    )
    LEFT JOIN counted USING (ciudad_id, day)
)
SELECT d.*,
       CASE WHEN d.day >= '2023-01-07'
            THEN avg(d.requests) OVER (PARTITION BY d.ciudad_id ORDER BY d.day ROWS 6 PRECEDING)
            END AS mean_7_days,
       earlier.requests AS requests_year_before
FROM dense d
LEFT JOIN dense earlier ON earlier.ciudad_id = d.ciudad_id AND earlier.day = d.day - 364
