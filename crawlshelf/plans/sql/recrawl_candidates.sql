SELECT book_id, url, crawl_time, CASE
    WHEN title IN ('请求失败', '解析出错') THEN 'failed'
    WHEN title IS NULL OR title = '未知标题' THEN 'incomplete'
    WHEN crawl_time IS NULL OR crawl_time < '2025-01-01' THEN 'stale'
END AS reason
FROM book_catalogue
WHERE regexp_full_match(book_id, '[0-9]+') AND reason IS NOT NULL AND NOT EXISTS (
    FROM (SELECT ${book_number} AS number, ts FROM fetch_log WHERE status = 200)
    WHERE number = book_id AND (crawl_time IS NULL OR strftime(ts, '%Y-%m-%d %H:%M:%S') > crawl_time)
)
