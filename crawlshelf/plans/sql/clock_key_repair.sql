WITH claims AS (
    SELECT
        *,
        regexp_full_match(book_id, '(unknown|error|failed)_[0-9]+') AND url IS NOT NULL AS moves,
        if(moves, split_part(book_id, '_', 1) || '_' || sha256(url), book_id) AS new_id
    FROM book_catalogue
)
SELECT book_id AS old_id, new_id, url, crawl_time, row_number() OVER rivals = 1 AS kept
FROM claims
WINDOW rivals AS (PARTITION BY new_id ORDER BY crawl_time DESC NULLS LAST, moves, book_id DESC)
QUALIFY moves
