WITH final_values AS (
    SELECT book_id, field_name, arg_max(new_value, step)::JSON AS field_value FROM ${field_settings} GROUP BY ALL
)
SELECT
    book_id,
    book ->> 'title' AS title,
    book ->> 'subtitle' AS subtitle,
    book ->> 'original_title' AS original_title,
    book ->> 'author' AS author,
    book ->> 'translator' AS translator,
    book ->> 'publisher' AS publisher,
    book ->> 'series' AS series,
    book ->> 'publish_date' AS publish_date,
    book ->> 'pages' AS pages,
    book ->> 'price' AS price,
    book ->> 'binding' AS binding,
    book ->> 'isbn' AS isbn,
    book ->> 'rating_score' AS rating_score,
    (book ->> 'rating_people')::INT AS rating_people,
    book ->> 'url' AS url,
    book ->> 'cover_url' AS cover_url,
    book ->> 'crawl_time' AS crawl_time,
    CASE
        WHEN (book ->> 'js_tags') IS NOT NULL THEN coalesce(array_to_string((book -> 'js_tags')::VARCHAR[], '|'), '')
    END AS js_tags,
    book ->> 'error_info' AS error_info,
    (book ->> 'comments_count')::INT AS comments_count,
    (book ->> 'reviews_count')::INT AS reviews_count,
    book ->> 'ebook_price' AS ebook_price,
    book ->> 'ebook_url' AS ebook_url
FROM (SELECT book_id, json_group_object(field_name, field_value) AS book FROM final_values GROUP BY book_id)
