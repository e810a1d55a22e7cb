WITH paced AS (
    SELECT
        host,
        ts - lag(ts) OVER (PARTITION BY host, node ORDER BY ts, event_id) AS own_pause,
        ts - lag(ts) OVER (PARTITION BY host ORDER BY ts, event_id) AS any_pause,
        date_trunc('minute', ts) AS minute_start,
        count(*) OVER (PARTITION BY host, date_trunc('minute', ts)) AS in_minute
    FROM ${attempts}
)
SELECT
    host,
    count(*) AS attempts,
    count(*) FILTER (own_pause < INTERVAL 5 SECOND) AS too_soon_same_node,
    count(*) FILTER (any_pause < INTERVAL 5 SECOND) AS too_soon_any_node,
    max(in_minute) AS peak_per_minute,
    first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute
FROM paced
GROUP BY host
