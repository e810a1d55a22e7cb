SELECT
    kind, priority, count(*) AS requests, count(wait) AS attempted,
    avg(wait) AS mean_wait_s, median(wait) AS median_wait_s, max(wait) AS max_wait_s
FROM (SELECT *, (epoch_us(first_attempt) - epoch_us(queued_at)) / 1e6 AS wait FROM ${requests})
GROUP BY kind, priority
