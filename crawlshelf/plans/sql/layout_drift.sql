WITH days AS (
    SELECT ${host} AS host, fetched_at::DATE AS fetch_day, field_name, count(*) AS page_count,
        count(*) FILTER (tier = 1) AS hits
    FROM ${rule_extraction} JOIN crawl_pages USING (capture_id)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(sum(page_count) OVER earlier, 0)::BIGINT AS earlier_pages,
    coalesce(sum(hits) OVER earlier, 0)::BIGINT AS earlier_hits,
    page_count >= 5 AND earlier_pages >= 5 AND 2 * hits * earlier_pages < earlier_hits * page_count AS drifted
FROM days
WINDOW earlier AS (PARTITION BY host, field_name ORDER BY fetch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
