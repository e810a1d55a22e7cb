SELECT
    book_id, count(*) AS record_count, count(DISTINCT url) AS url_count,
    min(event_id) AS first_event_id, max(event_id) AS last_event_id,
    NOT regexp_full_match(book_id, '[0-9]+') AND url_count >= 2 AS collision
FROM ${changes}
GROUP BY book_id
HAVING record_count >= 2
