WITH decoded AS (
    SELECT
        entry_id,
        regexp_replace(try(decode(raw)), '^[\s\v]+|[\s\v]+$', '', 'g') AS url,
        CASE
            WHEN url IS NULL THEN 'bad_utf8'
            WHEN url ILIKE 'http://%' OR url ILIKE 'https://%' THEN 'queued'
            ELSE 'not_url'
        END AS outcome
    FROM start_urls
)
SELECT
    *,
    CASE WHEN outcome = 'queued' THEN row_number() OVER (PARTITION BY outcome ORDER BY entry_id DESC) END AS queue_pos,
    count(*) FILTER (outcome = 'queued') OVER () AS queue_length
FROM decoded
