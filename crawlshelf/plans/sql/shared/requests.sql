-- The queued requests with their host, fingerprint and the time of their first attempt.
SELECT
    *,
    ${host} AS host,
    ${canonical_url} AS canonical_url,
    sha256(canonical_url) AS fingerprint,
    (SELECT min(ts) FROM fetch_log WHERE fetch_log.request_id = queued_requests.request_id) AS first_attempt
FROM queued_requests
