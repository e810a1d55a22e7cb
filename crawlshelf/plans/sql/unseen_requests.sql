SELECT * FROM (
    SELECT request_id, url, fingerprint, bypass_dedup, fingerprint IN (FROM seen_fingerprints) AS was_seen
    FROM ${requests}
)
WHERE bypass_dedup OR NOT was_seen
