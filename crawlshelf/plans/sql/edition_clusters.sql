WITH RECURSIVE books AS (
    SELECT book_id, isbn13, CASE
        WHEN title NOT IN ('', '未知', '未知标题', '请求失败', '解析出错')
            AND author NOT IN ('', '未知', '未知标题', '请求失败', '解析出错')
        THEN [title, author]
    END AS naming
    FROM book_catalogue JOIN ${isbn_check} USING (book_id)
), links AS (
    SELECT a.book_id AS member, b.book_id AS other FROM books AS a JOIN books AS b USING (isbn13)
    UNION
    SELECT a.book_id, b.book_id FROM books AS a JOIN books AS b USING (naming)
), reached AS (
    SELECT book_id, book_id AS member FROM books
    UNION
    SELECT book_id, other FROM reached JOIN links USING (member)
)
SELECT book_id, min(member) AS work_id, count(*) AS work_size FROM reached GROUP BY book_id
