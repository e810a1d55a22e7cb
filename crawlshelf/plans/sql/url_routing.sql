WITH routed AS (
    SELECT url, kind, regexp_extract(url, '^[^?#]*') AS path, CASE
        WHEN ${book_number} IS NOT NULL THEN 'detail'
        WHEN path LIKE '%/tag/' THEN 'index'
        WHEN path LIKE '%/tag/%' THEN 'list'
        ELSE 'other'
    END AS route
    FROM queued_requests
)
SELECT
    url, route, coalesce(${book_number}, 'unknown_' || sha256(url)) AS book_id,
    count(*) AS requests, count(*) FILTER (kind <> route) AS misrouted
FROM routed
GROUP BY url, route
