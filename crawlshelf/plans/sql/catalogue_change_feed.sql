WITH batches AS (
    SELECT received_at::DATE AS batch_day, book_id, count(*) AS record_count FROM ${changes} GROUP BY ALL
), settings AS (
    SELECT setting.*, coalesce(setter.received_at::DATE, '-infinity'::DATE) AS known_since
    FROM ${field_settings} AS setting LEFT JOIN ${changes} AS setter USING (book_id, step)
), states AS (
    SELECT
        batch_day,
        book_id,
        record_count,
        field_name,
        arg_max(new_value, step) AS value_after,
        arg_max(new_value, step) FILTER (known_since < batch_day) AS value_before
    FROM batches JOIN settings USING (book_id)
    WHERE known_since <= batch_day
    GROUP BY ALL
), books AS (
    SELECT
        batch_day,
        book_id,
        record_count,
        count(value_before) = 0 AS is_new,
        string_agg(field_name, ',' ORDER BY field_name)
            FILTER (value_after <> coalesce(value_before, 'null')) AS changed,
        json_group_object(field_name, value_after::JSON) AS book
    FROM states
    GROUP BY batch_day, book_id, record_count
)
SELECT
    batch_day,
    book_id,
    record_count,
    CASE WHEN is_new THEN 'inserted' WHEN changed IS NULL THEN 'unchanged' ELSE 'modified' END AS outcome,
    coalesce(changed, '') AS changed_fields,
    book ->> 'title' AS title,
    book ->> 'rating_score' AS rating_score,
    book ->> 'crawl_time' AS crawl_time
FROM books
