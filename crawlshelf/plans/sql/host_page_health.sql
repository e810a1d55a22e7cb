SELECT *, page_count / sum(page_count) OVER (PARTITION BY host) AS host_share
FROM (
    SELECT ${host} AS host, verdict, count(*) AS page_count, count(DISTINCT url) AS url_count,
        avg(body_bytes) AS mean_bytes
    FROM ${classified_pages}
    GROUP BY ALL
)
