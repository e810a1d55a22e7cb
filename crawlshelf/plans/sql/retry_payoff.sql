WITH history AS (
    SELECT
        status,
        lag(status) OVER earlier AS after_status,
        count(*) OVER earlier AS earlier_attempts,
        count(*) FILTER (status = 200) OVER earlier AS earlier_successes
    FROM ${attempts}
    WHERE request_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY request_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    after_status,
    earlier_attempts::INT AS retry_no,
    count(*) AS retries,
    count(*) FILTER (status = 200) AS successes,
    ((2000 * successes + retries) // (2 * retries)) / 10 AS success_pct
FROM history
WHERE earlier_attempts > 0 AND earlier_successes = 0
GROUP BY 1, 2
