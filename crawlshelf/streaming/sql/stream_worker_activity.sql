WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY node ORDER BY ts) > INTERVAL 5 MINUTE AS after_pause FROM ${attempts}
)
SELECT
    node, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts, count(*) FILTER (status = 200) AS successes,
    lead(min(ts)) OVER (PARTITION BY node ORDER BY run) AS resumed_at
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY node ORDER BY ts) AS run FROM paused)
GROUP BY node, run
