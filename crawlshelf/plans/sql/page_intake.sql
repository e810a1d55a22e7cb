WITH checked AS (
    SELECT *, CASE
        WHEN NOT (url ILIKE 'http://%' OR url ILIKE 'https://%') THEN 'bad_url'
        WHEN kind NOT IN ('index', 'list', 'detail') THEN 'bad_kind'
        WHEN status NOT BETWEEN 100 AND 599 THEN 'bad_status'
    END AS fault
    FROM crawl_pages
)
SELECT
    capture_id,
    coalesce(fault, if(capture_id = min(capture_id) OVER copies, 'accepted', 'duplicate')) AS outcome,
    fetched_at::DATE AS fetch_day
FROM checked
WINDOW copies AS (PARTITION BY fault, url, fetched_at, html)
