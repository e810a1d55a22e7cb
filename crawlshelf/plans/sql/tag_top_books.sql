SELECT
    tag,
    row_number() OVER (PARTITION BY tag ORDER BY score DESC NULLS LAST, rating_people DESC NULLS LAST, book_id)::INT
        AS place,
    book_id, title, score, rating_people,
    count(*) OVER (PARTITION BY tag) AS tag_books
FROM ${book_tags} JOIN ${scored_books} USING (book_id)
QUALIFY place <= 5 AND score IS NOT NULL
