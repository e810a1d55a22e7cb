WITH moves AS (
    SELECT host, queued_at AS moment, true AS entering FROM ${requests}
    UNION ALL
    SELECT host, greatest(queued_at, first_attempt), false FROM ${requests} WHERE first_attempt IS NOT NULL
), hours AS (
    SELECT
        host, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (entering) AS entered, count(*) FILTER (NOT entering) AS served
    FROM moves
    GROUP BY ALL
)
SELECT *, (sum(entered - served) OVER (PARTITION BY host ORDER BY hour_start))::BIGINT AS backlog FROM hours
