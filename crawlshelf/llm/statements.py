"""DuckDB reference queries that define the expected output of selected jobs. They are not designed to scale."""

TOP_QUANTIZED_INNER_PRODUCTS_SQL = """
WITH rounded AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM rounded query JOIN rounded other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), held AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text
        ) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 4, 1)
    )
), links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)
GROUP BY doc_id, size
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), arranged AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM arranged JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, strpos(filter_order, letter)::INT AS step, letter
    FROM arranged JOIN letters ON length(filter_order) = 5
), worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM worded
), met AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM met
GROUP BY part, filter_order, step, letter
"""
