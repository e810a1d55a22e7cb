SELECT
    fingerprint, canonical_url,
    least(count(*) FILTER (NOT bypass_dedup), 1) AS passed_new,
    count(*) FILTER (bypass_dedup) AS passed_bypass
FROM ${requests}
WHERE bypass_dedup OR fingerprint NOT IN (FROM seen_fingerprints)
GROUP BY fingerprint, canonical_url
