-- One row per value that a stored row (step 0) or a record sets, as JSON, with the value before it.
SELECT book_id, step, event_id, crawl_time, field_name, new_value,
    lag(new_value, 1, 'null') OVER (PARTITION BY book_id, field_name ORDER BY step) AS old_value
FROM (
    SELECT *, json_extract(fields, '$.' || field_name)::VARCHAR AS new_value
    FROM (
        SELECT book_id, step, event_id, crawl_time, present, to_json(setter) AS fields,
            unnest(json_keys(to_json(setter))) AS field_name
        FROM (SELECT *, 0 AS step FROM book_catalogue UNION ALL BY NAME SELECT * FROM ${changes}) AS setter
    )
    WHERE field_name NOT IN ('book_id', 'step', 'event_id', 'node', 'received_at', 'present')
        AND (step = 0 OR list_contains(present, field_name))
)
