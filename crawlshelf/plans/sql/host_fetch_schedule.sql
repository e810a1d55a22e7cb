WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY queued_at, priority DESC, request_id) AS host_pos
    FROM ${requests}
)
SELECT
    request_id, host, host_pos,
    max(queued_at - to_seconds(5 * host_pos)) OVER (PARTITION BY host ORDER BY host_pos)
        + to_seconds(5 * host_pos) AS fetch_at
FROM numbered
