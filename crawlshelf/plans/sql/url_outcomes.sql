SELECT
    url, count(*) AS attempts, count(*) FILTER (status = 200) AS successes, min(ts) AS first_ts, max(ts) AS last_ts,
    last(status ORDER BY n) AS last_status,
    last(error_kind ORDER BY n) AS last_error_kind,
    count(*) - coalesce(max(n) FILTER (status = 200), 0) AS failures_since_success
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY ts, event_id) AS n FROM ${attempts})
GROUP BY url
