SELECT book_id, title, author, rating_score, rating_people, coalesce(array_to_string(js_tags, ', '), '') AS tags
FROM book_catalogue
WHERE regexp_matches(title, 'élanth|^velmor|雾灯', 'i')
