SELECT
    coalesce(nullif(publisher, ''), '未知') AS publisher,
    coalesce(try_cast(regexp_extract(publish_date, '^[0-9]{4}') AS INT), 0) AS pub_year,
    count(*) AS books, count(score) AS rated_books, avg(score) AS mean_score,
    count(*) FILTER (ebook_url <> '') AS ebooks
FROM ${scored_books}
GROUP BY 1, 2
