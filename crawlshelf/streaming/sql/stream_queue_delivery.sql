WITH versions AS (
    SELECT request.*, version_day, count(*) OVER (PARTITION BY version_day) AS queue_length
    FROM queued_requests AS request
    JOIN (SELECT DISTINCT queued_at::DATE AS version_day FROM queued_requests) ON queued_at::DATE <= version_day
    WHERE queued_at::DATE = version_day
        OR NOT EXISTS (FROM fetch_log WHERE fetch_log.request_id = request.request_id AND ts < version_day)
), deliveries AS (
    FROM versions QUALIFY version_day = min(version_day) OVER (PARTITION BY request_id)
)
SELECT
    request_id,
    version_day,
    row_number() OVER (PARTITION BY version_day ORDER BY priority DESC, queued_at, request_id) AS place,
    url,
    kind,
    priority,
    bypass_dedup,
    queue_length
FROM deliveries
