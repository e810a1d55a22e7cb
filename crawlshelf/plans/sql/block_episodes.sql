WITH marked AS (
    SELECT
        *,
        coalesce(status IN (403, 429), false) AS blocked,
        row_number() OVER (PARTITION BY node, host ORDER BY ts, event_id) AS n,
        min(ts) FILTER (status = 200) OVER (PARTITION BY node, host ORDER BY ts DESC, event_id DESC) AS next_success
    FROM ${attempts}
)
SELECT
    arg_min(event_id, n) AS first_event_id, node, host,
    min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts, min(next_success) AS recovered_at
FROM (SELECT *, n - row_number() OVER (PARTITION BY node, host ORDER BY n) AS episode FROM marked WHERE blocked)
GROUP BY node, host, episode
