SELECT
    host,
    date_trunc('hour', ts) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (status = 200) AS successes,
    count(*) FILTER (status IN (403, 429)) AS blocked,
    count(*) FILTER (status IS NULL) AS unanswered,
    ((2000 * successes + attempts) // (2 * attempts)) / 10 AS availability_pct
FROM ${attempts}
GROUP BY host, hour_start
