-- Each book's distinct, non-empty tags.
SELECT DISTINCT book_id, tag FROM (SELECT book_id, unnest(js_tags) AS tag FROM book_catalogue) WHERE tag <> ''
