-- The catalogue with each rated book's score as a number.
SELECT *, CASE WHEN regexp_full_match(rating_score, '[0-9]{1,2}(\.[0-9])?') THEN rating_score::DOUBLE END AS score
FROM book_catalogue
