WITH judged AS (
    SELECT
        node,
        (row_number() OVER (PARTITION BY node ORDER BY received_at, event_id) - 1) // 100 + 1 AS batch_no,
        CASE
            WHEN step = 1 AND book_id NOT IN (SELECT book_id FROM book_catalogue) THEN 'inserted'
            WHEN event_id IN (SELECT event_id FROM ${field_settings} WHERE new_value <> old_value) THEN 'modified'
            ELSE 'unchanged'
        END AS effect
    FROM ${changes}
)
SELECT
    node, batch_no, count(*) AS record_count,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'modified') AS modified,
    count(*) FILTER (effect = 'unchanged') AS unchanged
FROM judged
GROUP BY node, batch_no
