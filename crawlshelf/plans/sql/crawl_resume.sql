WITH pending AS (
    SELECT * FROM ${requests}
    WHERE request_id IN (SELECT request_id FROM ${offsite_split} WHERE onsite)
    WINDOW alike AS (PARTITION BY canonical_url, bypass_dedup)
    QUALIFY if(
        bypass_dedup,
        first_attempt IS NULL,
        count(first_attempt) OVER alike = 0 AND row_number() OVER (alike ORDER BY queued_at, request_id) = 1
    )
)
SELECT request_id, url, kind, priority, row_number() OVER (ORDER BY priority DESC, queued_at, request_id) AS queue_pos
FROM pending
