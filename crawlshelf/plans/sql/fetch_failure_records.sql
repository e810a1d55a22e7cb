SELECT
    event_id,
    coalesce(${book_number}, 'failed_' || sha256(url)) AS book_id,
    url,
    '请求失败' AS title,
    CASE error_kind
        WHEN 'http' THEN coalesce('HTTP ' || status, 'HTTP')
        WHEN 'dns' THEN 'DNS解析失败'
        WHEN 'timeout' THEN '请求超时'
        ELSE coalesce(message, '')
    END AS error_info,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS crawl_time
FROM ${attempts}
WHERE error_kind IS NOT NULL
