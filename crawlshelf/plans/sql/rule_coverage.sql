SELECT
    field_name, tier, count(*) AS page_count,
    count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS page_share,
    min(capture_id) AS example_id
FROM ${rule_extraction}
GROUP BY field_name, tier
