SELECT
    host,
    row_number() OVER (PARTITION BY host ORDER BY priority DESC, url)::INT AS slot,
    url,
    priority,
    greatest(count(*) OVER (PARTITION BY host) - 12, 0) AS deferred
FROM (SELECT host, url, max(priority) AS priority FROM ${requests} WHERE first_attempt IS NULL GROUP BY ALL)
QUALIFY slot <= 12
