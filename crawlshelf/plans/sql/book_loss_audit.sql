WITH traces AS (
    SELECT ${book_number} AS book_id, 'request' AS trace, true AS good FROM queued_requests
    UNION ALL
    SELECT ${book_number}, 'attempt', status = 200 FROM ${attempts}
    UNION ALL
    SELECT ${book_number}, 'page', verdict = 'ok' FROM ${classified_pages}
    UNION ALL
    SELECT book_id, 'record', NOT list_contains(present, 'error_info') FROM (SELECT DISTINCT * FROM book_records)
    UNION ALL
    SELECT book_id, 'row', title NOT IN ('请求失败', '解析出错') FROM book_catalogue
)
SELECT
    book_id,
    count(*) FILTER (trace = 'request') AS requests,
    count(*) FILTER (trace = 'attempt') AS attempts,
    count(*) FILTER (trace = 'attempt' AND good) AS successes,
    count(*) FILTER (trace = 'page' AND good) AS usable_pages,
    count(*) FILTER (trace = 'record' AND good) AS good_records,
    CASE
        WHEN good_records > 0 THEN 'recorded'
        WHEN usable_pages > 0 THEN 'no_record'
        WHEN successes > 0 THEN 'no_page'
        WHEN bool_or(trace IN ('attempt', 'page', 'record')) THEN 'failed'
        WHEN requests > 0 THEN 'not_fetched'
        ELSE 'not_requested'
    END AS stage,
    count(*) FILTER (trace = 'row' AND good) > 0 AS catalogued
FROM traces
WHERE regexp_full_match(book_id, '[0-9]+')
GROUP BY book_id
