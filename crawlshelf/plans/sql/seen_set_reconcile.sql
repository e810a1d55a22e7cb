SELECT
    fingerprint,
    CASE WHEN count(ts) = 0 THEN 'seen_only'
        WHEN count(seen.fingerprint) = 0 THEN 'fetched_only' ELSE 'both' END AS state,
    count(ts) AS fetches,
    min(ts) AS first_fetched
FROM seen_fingerprints AS seen
FULL JOIN (SELECT sha256(${canonical_url}) AS fingerprint, ts FROM ${attempts} WHERE status = 200) USING (fingerprint)
GROUP BY 1
