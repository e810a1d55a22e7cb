SELECT
    capture_id,
    kind,
    coalesce(status, 200) AS effective_status,
    effective_status BETWEEN 200 AND 299
        OR effective_status IN (403, 404)
        OR (effective_status = 429 AND kind IN ('index', 'list', 'detail'))
        OR (effective_status = 302 AND kind IN ('index', 'list')) AS accepted,
    CASE WHEN NOT accepted THEN 'HTTP ' || effective_status END AS error_info
FROM crawl_pages
