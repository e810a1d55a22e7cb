WITH targets AS (
    SELECT canonical_url, count(*) AS links, count(DISTINCT parent_url) AS parents
    FROM ${requests}
    WHERE parent_url IS NOT NULL
    GROUP BY ALL
)
SELECT
    canonical_url, links, parents, count(verdict) AS copies,
    CASE WHEN bool_or(verdict = 'ok') THEN 'held' WHEN count(verdict) > 0 THEN 'unusable' ELSE 'missing' END AS state
FROM targets
LEFT JOIN (SELECT ${canonical_url} AS canonical_url, verdict FROM ${classified_pages}) USING (canonical_url)
GROUP BY canonical_url, links, parents
