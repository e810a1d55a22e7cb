SELECT
    event_id, field_name, book_id,
    settings.old_value ->> '$' AS old_value,
    settings.new_value ->> '$' AS new_value,
    crawl_time AS valid_from,
    lead(crawl_time) OVER (PARTITION BY book_id, field_name ORDER BY step) AS valid_to
FROM ${field_settings} AS settings
WHERE step > 0
    AND settings.new_value <> settings.old_value
    AND field_name IN ('title', 'author', 'publisher', 'price', 'rating_score', 'ebook_price')
