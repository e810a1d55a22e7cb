WITH tried AS (
    SELECT
        capture_id, field_name, tier, rule_id, default_value,
        try(regexp_extract(html, regex, 1)) AS raw,
        regexp_replace(
            if(strip_tags, regexp_replace(raw, '<[^>]+>', '', 'g'), raw), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ) AS found
    FROM crawl_pages, extract_rules
    WHERE kind = 'detail' AND strlen(html) >= 1000 AND rule_set = 'book'
)
SELECT
    capture_id,
    field_name,
    coalesce(
        first(found ORDER BY tier, rule_id) FILTER (found <> ''), first(default_value ORDER BY tier, rule_id)
    ) AS field_value,
    coalesce(min(tier) FILTER (found <> ''), 0) AS tier
FROM tried
GROUP BY capture_id, field_name
