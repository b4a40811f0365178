WITH steps AS (
    SELECT lag(event_type) OVER by_time AS from_state, event_type AS to_state,
           date_diff('microsecond', lag(ts) OVER by_time, ts) / 3.6e9 AS hours
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
)
SELECT from_state, to_state, count(*) AS transitions, avg(hours) AS mean_hours
FROM steps WHERE from_state <> to_state AND hours < 500
GROUP BY ALL
