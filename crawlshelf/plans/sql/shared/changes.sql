-- Each record with a key once, with its crawl time filled in and its `step` among the records of its book.
SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY crawl_time, event_id) AS step
FROM (
    SELECT DISTINCT * REPLACE (
        coalesce(crawl_time, strftime(received_at, '%Y-%m-%d %H:%M:%S')) AS crawl_time,
        list_append(present, 'crawl_time') AS present
    )
    FROM book_records
    WHERE book_id <> ''
)
