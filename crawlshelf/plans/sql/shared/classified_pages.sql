-- The stored pages with their size and verdict.
SELECT
    *,
    coalesce(strlen(html), 0) AS body_bytes,
    CASE
        WHEN contains(final_url, 'login') OR contains(final_url, '://sec.') THEN 'login'
        WHEN body_bytes = 0 THEN 'empty'
        WHEN status = 403 THEN 'forbidden'
        WHEN contains(html, '验证码') OR contains(html, '人机验证') THEN 'challenge'
        WHEN body_bytes < 1000 THEN 'short'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
        ELSE 'ok'
    END AS verdict
FROM crawl_pages
