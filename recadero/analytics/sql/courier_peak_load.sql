-- uses: accumulating_snapshot, known_couriers
WITH ends AS (
    SELECT mensajero_id, unnest([assigned_at, delivered_at]) AS moment, unnest([1, -1]) AS change
    FROM accumulating_snapshot
    JOIN mensajeria_servicio ON id = Servicio_ID_Operacional
    JOIN known_couriers USING (mensajero_id)
    WHERE delivered_at > assigned_at
),
loads AS (
    SELECT mensajero_id, moment, count(*) FILTER (change = 1) AS begun,
           sum(sum(change)) OVER by_time AS carried,
           date_diff('microsecond', moment, lead(moment) OVER by_time) AS lasted
    FROM ends GROUP BY mensajero_id, moment
    WINDOW by_time AS (PARTITION BY mensajero_id ORDER BY moment)
)
SELECT mensajero_id, sum(begun)::BIGINT AS services, max(carried)::BIGINT AS peak_services,
       first(moment ORDER BY carried DESC, moment) AS peak_at,
       (sum(lasted) FILTER (carried > 0)) / 3.6e9 AS busy_hours
FROM loads GROUP BY ALL
