SELECT request.request_id, request.url, request.kind, queued_at, count(event_id) AS timely_attempts
FROM queued_requests AS request
LEFT JOIN ${attempts} AS attempt
    ON attempt.request_id = request.request_id AND ts BETWEEN queued_at AND queued_at + INTERVAL 5 MINUTE
GROUP BY ALL
HAVING count(*) FILTER (status = 200) = 0
