SELECT
    ts::DATE AS fetch_day,
    host,
    if(error_kind IN ('dns', 'timeout'), error_kind, coalesce('HTTP ' || status, 'other')) AS cause,
    count(*) AS failures, count(DISTINCT url) AS url_count, count(DISTINCT node) AS node_count
FROM ${attempts}
WHERE error_kind IS NOT NULL OR status IS DISTINCT FROM 200
GROUP BY ALL
