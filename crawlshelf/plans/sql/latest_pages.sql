WITH copies AS (
    SELECT *, ${canonical_url} AS canonical_url, verdict = 'ok' AS ok,
        row_number() OVER (ORDER BY fetched_at, capture_id) AS n
    FROM ${classified_pages}
)
SELECT
    canonical_url,
    arg_max(capture_id, n) FILTER (ok) AS capture_id,
    max(fetched_at) FILTER (ok) AS fetched_at,
    count(*) FILTER (ok) AS ok_copies,
    count(DISTINCT html) FILTER (ok) AS versions,
    max(n) > max(n) FILTER (ok) AS failed_since
FROM copies
GROUP BY canonical_url
HAVING bool_or(ok)
