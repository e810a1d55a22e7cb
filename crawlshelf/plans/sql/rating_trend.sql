SELECT
    book_id,
    count(*) AS observations,
    first(rating_score ORDER BY step)::DOUBLE AS first_score,
    last(rating_score ORDER BY step)::DOUBLE AS last_score,
    (10 * last_score)::INT - (10 * first_score)::INT AS change_tenths,
    last(rating_people ORDER BY step)::BIGINT - first(rating_people ORDER BY step) AS voters_gained
FROM ${changes}
WHERE list_contains(present, 'rating_score') AND regexp_full_match(rating_score, '[0-9]{1,2}(\.[0-9])?')
GROUP BY book_id
HAVING observations >= 2
