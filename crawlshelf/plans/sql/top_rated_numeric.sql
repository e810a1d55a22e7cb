SELECT row_number() OVER (ORDER BY score DESC, book_id)::INT AS place, book_id, title, score, rating_people
FROM ${scored_books}
WHERE score IS NOT NULL
QUALIFY place <= 5
