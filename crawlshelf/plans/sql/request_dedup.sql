SELECT
    request_id, url, fingerprint, kind, priority, bypass_dedup,
    if(bypass_dedup, 0, count(*) OVER (PARTITION BY fingerprint, bypass_dedup) - 1) AS dropped
FROM ${requests}
QUALIFY bypass_dedup OR row_number() OVER (PARTITION BY fingerprint, bypass_dedup ORDER BY queued_at, request_id) = 1
