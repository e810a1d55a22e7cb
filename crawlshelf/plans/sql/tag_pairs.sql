WITH sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS books FROM ${book_tags})
SELECT
    a.tag AS tag_a, b.tag AS tag_b, count(*) AS books_both, a.books AS books_a, b.books AS books_b,
    count(*) / (a.books + b.books - count(*)) AS overlap
FROM sized AS a JOIN sized AS b ON a.book_id = b.book_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.books, b.books
HAVING count(*) >= 2
