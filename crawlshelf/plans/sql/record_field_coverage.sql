WITH fields AS (
    SELECT column_name AS field_name FROM (DESCRIBE book_catalogue)
), states AS (
    SELECT field_name, json_extract_string(record, '$.' || field_name) AS shown, CASE
        WHEN record IS NULL THEN NULL
        WHEN NOT list_contains(present, field_name) THEN 'absent'
        WHEN shown IS NULL THEN 'null'
        WHEN shown IN ('', '未知', '未知标题', '请求失败', '解析出错') THEN 'placeholder'
        WHEN (field_name, shown) IN (('js_tags', '[]'), ('rating_people', '0')) THEN 'placeholder'
        ELSE 'filled'
    END AS state
    FROM fields LEFT JOIN (SELECT DISTINCT present, to_json(book_records) AS record FROM book_records) ON true
)
SELECT
    field_name,
    count(*) FILTER (state = 'absent') AS absent_count,
    count(*) FILTER (state = 'null') AS null_count,
    count(*) FILTER (state = 'placeholder') AS placeholder_count,
    count(*) FILTER (state = 'filled') AS filled_count,
    filled_count / nullif(count(state), 0) AS filled_share
FROM states
GROUP BY field_name
