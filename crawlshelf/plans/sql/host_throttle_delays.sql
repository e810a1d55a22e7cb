SELECT
    host,
    count(*) AS attempts,
    count(*) FILTER (status = 200) AS successes,
    greatest(avg(elapsed_ms), avg(elapsed_ms) FILTER (status = 200)) AS latency_ms,
    if(successes = 0, 30, least(greatest(latency_ms / 1000 / 0.2, 5), 30)) AS delay_s,
    floor(3600 / delay_s)::BIGINT AS fetches_per_hour
FROM ${attempts}
WHERE elapsed_ms IS NOT NULL
GROUP BY host
