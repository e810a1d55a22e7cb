WITH judged AS (
    SELECT DISTINCT
        event_id, book_id, crawl_time, received_at,
        CASE WHEN coalesce(book_id, '') = '' THEN 100
            WHEN list_contains(present, 'error_info') THEN 200 END AS dropped_at,
        dropped_at IS NULL AND crawl_time IS NULL AS time_filled
    FROM book_records
)
SELECT
    event_id, book_id, if(time_filled, strftime(received_at, '%Y-%m-%d %H:%M:%S'), crawl_time) AS crawl_time,
    time_filled, dropped_at
FROM judged
