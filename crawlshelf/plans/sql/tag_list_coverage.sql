WITH listed AS (
    SELECT DISTINCT split_part(${canonical_url}, '?', 1) AS list_url, number
    FROM (SELECT parent_url AS url, number FROM (SELECT parent_url, ${book_number} AS number FROM queued_requests))
    WHERE number IS NOT NULL
        AND regexp_extract(url, '^[^?#]*') LIKE '%/tag/%'
        AND regexp_extract(url, '^[^?#]*') NOT LIKE '%/tag/'
)
SELECT
    list_url,
    count(*) AS books,
    count(book_id) FILTER (coalesce(title, '') NOT IN ('请求失败', '解析出错')) AS harvested,
    count(*) FILTER (title IN ('请求失败', '解析出错')) AS failed,
    count(*) FILTER (book_id IS NULL) AS missing,
    ((2000 * harvested + books) // (2 * books)) / 10 AS harvested_pct
FROM listed LEFT JOIN book_catalogue ON book_id = number
GROUP BY list_url
