SELECT row_number() OVER (ORDER BY priority DESC, queued_at, request_id)::INT AS place, request_id, url, kind, priority,
    queued_at
FROM ${requests}
WHERE first_attempt IS NULL
QUALIFY place <= 100
