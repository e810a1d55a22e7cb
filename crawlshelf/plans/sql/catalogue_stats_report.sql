WITH ranked AS (
    SELECT 'top_rated' AS section, row_number() OVER (ORDER BY rating_score DESC NULLS LAST, book_id) AS place, *
    FROM book_catalogue
    UNION ALL
    SELECT 'most_recent', row_number() OVER (ORDER BY crawl_time DESC NULLS LAST, book_id), * FROM book_catalogue
)
SELECT 'total' AS section, 1 AS place, count(*) AS total FROM book_catalogue
UNION ALL BY NAME
SELECT section, place::INT AS place, book_id, title, rating_score, rating_people, crawl_time
FROM ranked WHERE place <= 5
