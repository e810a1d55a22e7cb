WITH credits AS (
    SELECT book_id, 'author' AS person_role, unnest(string_split(author, ' / ')) AS person FROM book_catalogue
    UNION
    SELECT book_id, 'translator', unnest(string_split(translator, ' / ')) FROM book_catalogue
)
SELECT
    person_role, person, count(*) AS books, count(score) AS rated_books,
    sum(weight)::BIGINT AS voters,
    sum(score * weight) / nullif(sum(weight), 0) AS weighted_score,
    first(book_id ORDER BY score DESC, book_id) FILTER (score IS NOT NULL) AS best_book_id
FROM credits
JOIN (SELECT *, if(score IS NOT NULL AND rating_people > 0, rating_people, 0) AS weight FROM ${scored_books})
    USING (book_id)
WHERE person NOT IN ('', '未知')
GROUP BY person_role, person
