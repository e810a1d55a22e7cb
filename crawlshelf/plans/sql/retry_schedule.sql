WITH fetches AS (
    SELECT *, lead(failed_at) OVER (PARTITION BY url ORDER BY failed_at, origin, source_id) AS retried_at
    FROM (
        SELECT 'attempt' AS origin, event_id AS source_id, url, kind, ts AS failed_at FROM ${attempts}
        UNION ALL
        SELECT 'page', capture_id, url, kind, fetched_at FROM crawl_pages
    )
), retries AS (
    SELECT 'attempt' AS origin, event_id AS source_id, attempt_no, 10000 AS wait
    FROM ${attempt_ledger} WHERE action = 'retry'
    UNION ALL
    SELECT 'page', capture_id, attempt_no, 5000 + ('0x' || md5(capture_id::VARCHAR)[:8])::BIGINT % 10001
    FROM ${blocked_page_retries} WHERE action = 'retry'
)
SELECT
    origin, source_id, url, kind, attempt_no::INT AS retry_no, failed_at,
    failed_at + to_milliseconds(wait) AS due_at, retried_at
FROM retries JOIN fetches USING (origin, source_id)
