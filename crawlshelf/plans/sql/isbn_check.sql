WITH compacted AS (
    SELECT book_id, replace(replace(replace(coalesce(isbn, ''), '-', ''), ' ', ''), 'x', 'X') AS code,
        '978' || code[:9] AS stem
    FROM book_catalogue
), checked AS (
    SELECT book_id, code, CASE
        WHEN regexp_full_match(code, '97[89][0-9]{10}')
            AND list_sum([(ascii(code[i]) - 48) * (3 - i % 2 * 2) FOR i IN range(1, 14)]) % 10 = 0
        THEN code
        WHEN regexp_full_match(code, '[0-9]{9}[0-9X]')
            AND list_sum([least(ascii(code[i]) - 48, 10) * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
        THEN stem || (10 - list_sum([(ascii(stem[i]) - 48) * (3 - i % 2 * 2) FOR i IN range(1, 13)]) % 10) % 10
    END AS isbn13
    FROM compacted
)
SELECT
    book_id,
    CASE WHEN code = '' THEN 'missing' WHEN isbn13 IS NULL THEN 'invalid' ELSE 'valid' END AS state,
    isbn13,
    nullif(count(isbn13) OVER (PARTITION BY isbn13), 0) AS books_sharing
FROM checked
