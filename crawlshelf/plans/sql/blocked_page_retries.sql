SELECT
    capture_id, url, kind, verdict,
    count(*) FILTER (verdict <> 'ok') OVER (PARTITION BY url ORDER BY fetched_at, capture_id) AS attempt_no,
    if(attempt_no <= 3, 'retry', 'give_up') AS action,
    bool_or(verdict = 'ok') OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS recovered
FROM ${classified_pages}
QUALIFY verdict <> 'ok'
