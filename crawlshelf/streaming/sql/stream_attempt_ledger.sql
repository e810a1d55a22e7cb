SELECT
    url, count(*) AS refused, least(count(*), 3)::INT AS retries, count(*) > 3 AS gave_up,
    min(ts) FILTER (attempt_no = 4) AS gave_up_at, max(ts) AS last_refused_at
FROM ${attempt_ledger}
GROUP BY url
