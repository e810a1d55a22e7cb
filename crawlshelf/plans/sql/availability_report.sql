SELECT
    node, host, count(*) AS attempts, count(*) FILTER (status = 200) AS successes,
    ((2000 * successes + attempts) // (2 * attempts)) / 10 AS availability_pct,
    max(ts) FILTER (status = 200) AS last_success
FROM ${attempts}
GROUP BY node, host
