SELECT
    event_id, url, ts, status,
    row_number() OVER (PARTITION BY url ORDER BY ts, event_id) AS attempt_no,
    if(attempt_no <= 3, 'retry', 'give_up') AS action
FROM ${attempts}
WHERE status IN (403, 404, 408, 429, 500, 502, 503, 504)
